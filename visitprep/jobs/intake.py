"""Ingest workbooks incrementally and compute features using the state saved during training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitprep.jobs.features import encode_batch
from visitprep.jobs.state import latest_state
from visitprep.runtime.parallel import run_concurrently
from visitprep.schema import PATIENT_ID, ROW_ID
from visitprep.sources.versions import publish
from visitprep.streaming.ingest import follow_workbooks, read_audit, read_ingested

RAW_DIR = "raw"
FEATURES_DIR = "features"


def take_in_workbooks(
    spark: SparkSession, source: str, state: str, output: str, headers: str = "either"
) -> DataFrame:
    """Append workbooks that arrived since the last run to the raw table, then compute features for the whole table.

    The table is stored in ``raw`` under ``output``. ``features`` contains ``batch`` (CSV), a per-file ``audit``,
    ``rejects`` (invalid files and rows missing a patient ID) and ``quarantine`` (rows missing minutes).
    Patient-level values are computed across all workbooks. Returns the compact features.
    """
    state_path = latest_state(spark, state)
    raw_path = f"{output}/{RAW_DIR}"
    follow_workbooks(spark, source, raw_path, headers)
    ingested = read_ingested(spark, raw_path).requiring(PATIENT_ID)
    with publish(spark, f"{output}/{FEATURES_DIR}") as version:
        features_df, *_ = run_concurrently(
            spark,
            partial(encode_batch, ingested.keyed(ROW_ID), state_path, version),
            lambda: read_audit(spark, raw_path).write.parquet(version / "audit"),
            partial(ingested.rejects.write.parquet, version / "rejects"),
        )
    return features_df
