"""Queries that run a streaming job over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from visitprep.plans.feed import MESSAGE_ID
from visitprep.queries.shared import fit_and_save_model
from visitprep.runtime.scratch import create_scratch_dir
from visitprep.schema import ANONYMOUS_COLUMNS
from visitprep.sources.tables import read_records, table_path
from visitprep.streaming import features, ingest, lookups, monitors
from visitprep.streaming.arrivals import stream_feed


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each workbook exactly once as it arrives."""
    output_dir = create_scratch_dir(spark, "ingest")
    ingest.follow_workbooks(spark, table_path(data_dir, "workbook_files"), output_dir)
    return ingest.read_ingested(spark, output_dir).records


def stream_apply_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each incoming message into features using the saved model."""
    output_dir = create_scratch_dir(spark, "features")
    features.apply_features(
        _read_feed_stream(spark, data_dir),
        fit_and_save_model(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return features.feature_table(spark, output_dir).read()


def stream_entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the patient lookup table, inserting new patients and filling nulls for existing ones."""
    output_dir = create_scratch_dir(spark, "profiles")
    lookups.start_profile_upserts(
        _read_feed_stream(spark, data_dir), read_records(spark, data_dir), output_dir
    ).awaitTermination()
    return lookups.read_profiles(spark, output_dir)


def stream_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of deduplicated feed records, excluding patient IDs."""
    output_dir = create_scratch_dir(spark, "distinct")
    lookups.follow_distinct_records(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return (
        lookups.distinct_record_table(spark, output_dir)
        .read()
        .select(MESSAGE_ID, *ANONYMOUS_COLUMNS)
    )


def stream_missing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each column's daily missing rate to detect broken exports."""
    output_dir = create_scratch_dir(spark, "missing")
    monitors.watch_missing_values(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return monitors.read_missing_values(spark, output_dir)


def stream_label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of distinct patients per allergy, condition and diagnosis."""
    output_dir = create_scratch_dir(spark, "prevalence")
    monitors.watch_label_prevalence(
        _read_feed_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return monitors.prevalence_table(spark, output_dir).read()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, table_path(data_dir, "record_feed"))
