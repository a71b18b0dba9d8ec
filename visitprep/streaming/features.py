"""Encode incoming messages as features using the saved training state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitprep.jobs import QUARANTINE_DIR
from visitprep.jobs.state import latest_state
from visitprep.plans.cleaning import (
    clean_records_independently,
    get_invalid_duration_records,
)
from visitprep.plans.features import FeatureModel
from visitprep.plans.feed import MESSAGE_ID
from visitprep.runtime import files
from visitprep.runtime.parallel import run_concurrently
from visitprep.schema import RECORDS_SCHEMA
from visitprep.sources.growing import AppendTable
from visitprep.streaming.arrivals import deduplicate_stream, start_foreach_batch


def apply_features(
    feed_df: DataFrame, state_dir: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Write each message's compact features exactly once, and quarantine messages with an invalid duration.

    Messages are cleaned independently, so their features do not depend on the rest of the micro-batch. The job is
    pinned to the training state it first started with; after retraining, start it in a new folder.
    """
    model = _load_pinned_model(feed_df.sparkSession, state_dir, folder)

    def encode_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df.persist()
        try:
            # count() forces the state store commit, even when both tables skip a replayed batch.
            batch_df.count()
            features_df = model.encode(
                clean_records_independently(batch_df, model.modes)
            )
            run_concurrently(
                spark,
                lambda: feature_table(spark, folder).add(features_df, batch_id),
                lambda: quarantine_table(spark, folder).add(
                    get_invalid_duration_records(batch_df), batch_id
                ),
            )
        finally:
            batch_df.unpersist()

    return start_foreach_batch(
        deduplicate_stream(feed_df.select(MESSAGE_ID, *RECORDS_SCHEMA), [MESSAGE_ID]),
        encode_batch,
        folder,
        interval,
    )


def _load_pinned_model(
    spark: SparkSession, state_dir: str, folder: str
) -> FeatureModel:
    pointer_path = f"{folder}/state.json"
    if not files.exists(spark, pointer_path):
        files.write_json(spark, pointer_path, {"path": latest_state(spark, state_dir)})
    return FeatureModel.load_with(spark, files.read_json(spark, pointer_path)["path"])


def feature_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/features")


def quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/{QUARANTINE_DIR}")
