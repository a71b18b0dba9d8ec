"""Streaming upserts from the feed into the patient profile and distinct record tables.

Both tables merge by taking the minimum per key, which is order-independent and idempotent, so the jobs are stateless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitprep.operators.entities import first_non_null_values
from visitprep.plans.conventions import PERSONAL_COLUMNS
from visitprep.plans.feed import EDIT_ORDER, MESSAGE_ID
from visitprep.schema import ANONYMOUS_COLUMNS, PATIENT_ID, ROW_ID
from visitprep.sources.growing import UpsertTable
from visitprep.streaming.arrivals import start_foreach_batch


def start_profile_upserts(
    feed: DataFrame, records_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each patient's first non-null personal values, inserting new patients and filling nulls for existing ones.

    The table is initialized from ``records_df``, whose non-null values are never overwritten. Among feed messages the
    earliest edit takes precedence, so a late-arriving message can overwrite a value from a more recent edit.
    """
    table = _profile_table(feed.sparkSession, folder)
    if not table.exists():
        profiles_df = first_non_null_values(
            records_df, [PATIENT_ID], ROW_ID, PERSONAL_COLUMNS
        )
        initial_df = profiles_df.selectExpr(
            "*", "timestamp(NULL) AS edited_at", f"bigint(NULL) AS {MESSAGE_ID}"
        )
        table.add(_with_source_edits(initial_df), is_reduced=True)
    return start_foreach_batch(_with_source_edits(feed), table.add, folder, interval)


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current patient profiles; ``is_new`` flags patients that appear only in the feed."""
    value_exprs = (f"{column}.value AS {column}" for column in PERSONAL_COLUMNS)
    return (
        _profile_table(spark, folder)
        .read()
        .selectExpr(PATIENT_ID, *value_exprs, "is_new")
    )


def _with_source_edits(df: DataFrame) -> DataFrame:
    """Wrap each non-null personal value in a struct with the sort keys of its source edit.

    Initial values have null sort keys, so they sort first and take precedence.
    """
    sort_keys = ", ".join(EDIT_ORDER)
    value_exprs = (
        f"if({name} IS NULL, NULL, struct({sort_keys}, {name} AS value)) AS {name}"
        for name in PERSONAL_COLUMNS
    )
    return df.selectExpr(
        PATIENT_ID, *value_exprs, f"{MESSAGE_ID} IS NOT NULL AS is_new"
    )


def _profile_table(spark: SparkSession, folder: str) -> UpsertTable:
    merge_exprs = {column: f"min({column})" for column in (*PERSONAL_COLUMNS, "is_new")}
    return UpsertTable(spark, f"{folder}/profiles", [PATIENT_ID], merge_exprs)


def follow_distinct_records(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per distinct record, excluding the patient ID and keeping the lowest message ID."""
    table = distinct_record_table(feed.sparkSession, folder)
    return start_foreach_batch(
        feed.select(*ANONYMOUS_COLUMNS, MESSAGE_ID), table.add, folder, interval
    )


def distinct_record_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{folder}/records",
        ANONYMOUS_COLUMNS,
        {MESSAGE_ID: f"min({MESSAGE_ID})"},
    )
