"""Process a change feed of new and updated records. Messages may arrive out of order or more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count_distinct

from visitprep.functions.labels import split_labels
from visitprep.operators.entities import last_row_per_key
from visitprep.operators.joins import lookup_join
from visitprep.operators.reshape import distinct_values, explode_labels
from visitprep.operators.split import hash_split
from visitprep.plans.conventions import (
    BASELINE_CATEGORIES,
    MULTI_HOT_COLUMNS,
    SEED,
    TEST_SHARE,
)
from visitprep.runtime.scratch import measure
from visitprep.schema import PATIENT_ID, RECORDS_SCHEMA, ROW_ID

MESSAGE_ID = "message_id"

# Sort keys that determine the latest version of a record, regardless of arrival order.
EDIT_ORDER = ("edited_at", MESSAGE_ID)


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest version of each record in the feed."""
    return last_row_per_key(feed, [ROW_ID], EDIT_ORDER).select(*RECORDS_SCHEMA)


def find_unseen_values(train: DataFrame, feed: DataFrame) -> DataFrame:
    """Find feed categories and labels not seen in training, with message and patient counts and earliest edit time."""
    categorical_columns = [*BASELINE_CATEGORIES, "sessions"]
    known_values = distinct_values(
        train, categorical_columns, MULTI_HOT_COLUMNS
    ).selectExpr("*", "true AS is_known")
    value_exprs = {name: array(name) for name in categorical_columns} | {
        name: split_labels(name) for name in MULTI_HOT_COLUMNS
    }
    feed_values = explode_labels(
        feed, value_exprs, [MESSAGE_ID, PATIENT_ID, "edited_at"]
    ).withColumnRenamed("label", "value")
    return (
        lookup_join(
            feed_values.filter("value IS NOT NULL"),
            measure(known_values),
            ["column_name", "value"],
            MESSAGE_ID,
        )
        .filter("is_known IS NULL")
        .groupBy("column_name", col("value").alias("category"))
        .agg(
            count_distinct(MESSAGE_ID).alias("messages"),
            count_distinct(PATIENT_ID).alias("patients"),
            F.min("edited_at").alias("first_edited_at"),
        )
    )


def assign_stable_splits(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Assign existing and new patients to train or test by hash, so later messages cannot change an assignment."""
    patient_ids = records.selectExpr(PATIENT_ID, "false AS is_new").unionByName(
        feed.selectExpr(PATIENT_ID, "true AS is_new")
    )
    patients = patient_ids.groupBy(PATIENT_ID).agg(bool_and("is_new").alias("is_new"))
    return hash_split(PATIENT_ID, TEST_SHARE, SEED).assign(patients)
