"""Running counts over the feed.

Spark's state store tracks what has been counted, and each micro-batch writes only the updated counts. Counts never
decrease, so the output tables merge by taking the maximum per key, which makes batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitprep.operators.missingness import count_missing, to_presence_flags
from visitprep.plans.feed import MESSAGE_ID
from visitprep.plans.labels import prevalence, extract_report_labels
from visitprep.schema import ANONYMOUS_COLUMNS, PATIENT_ID
from visitprep.sources.growing import UpsertTable
from visitprep.streaming.arrivals import deduplicate_stream, start_foreach_batch


def watch_missing_values(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count missing values per column and UTC edit date to detect broken exports."""
    edit_date_expr = (
        "date_from_unix_date(int(floor(unix_seconds(edited_at) / 86400))) AS edit_date"
    )
    dated_df = feed.selectExpr(MESSAGE_ID, edit_date_expr, *ANONYMOUS_COLUMNS)
    deduplicated_df = deduplicate_stream(
        to_presence_flags(dated_df, keep=[MESSAGE_ID, "edit_date"]), [MESSAGE_ID]
    )
    counts_df = count_missing(deduplicated_df.drop(MESSAGE_ID), ["edit_date"])
    return _start_count_upserts(
        counts_df, _daily_table(feed.sparkSession, folder), folder, interval
    )


def read_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    counts_df = _daily_table(spark, folder).read()
    return counts_df.selectExpr(
        "*", "100D * n_missing / n_rows AS pct"
    ).withColumnRenamed("n_rows", "messages")


def _daily_table(spark: SparkSession, folder: str) -> UpsertTable:
    merge_exprs = {"n_rows": "max(n_rows)", "n_missing": "max(n_missing)"}
    return UpsertTable(
        spark, f"{folder}/daily", ["edit_date", "column_name"], merge_exprs
    )


def watch_label_prevalence(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain an exact count of distinct patients who ever had each allergy, condition and diagnosis."""
    dedup_keys = ["column_name", "label", PATIENT_ID]
    labels_df = deduplicate_stream(
        extract_report_labels(feed).select(*dedup_keys), dedup_keys
    )
    return _start_count_upserts(
        prevalence(labels_df),
        prevalence_table(feed.sparkSession, folder),
        folder,
        interval,
    )


def prevalence_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{folder}/counts",
        ["column_name", "label"],
        {"patients": "max(patients)"},
    )


def _start_count_upserts(
    counts_df: DataFrame, table: UpsertTable, folder: str, interval: str | None
) -> StreamingQuery:
    return start_foreach_batch(
        counts_df,
        lambda batch_df, _: table.add(batch_df, is_reduced=True),
        folder,
        interval,
    )
