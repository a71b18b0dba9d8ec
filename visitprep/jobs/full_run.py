"""Resumable end-to-end pipeline that runs the split and feature stages."""

import logging

from pyspark.sql import SparkSession

from visitprep.jobs.features import publish_features
from visitprep.jobs.splitting import open_with_sides, split_inputs, split_workbooks
from visitprep.jobs.state import latest_state
from visitprep.operators.encoders import TextEncoder
from visitprep.operators.fitted import StateError
from visitprep.plans.conventions import SEED, TEST_SHARE
from visitprep.plans.features import FeatureModel
from visitprep.sources.versions import Version, find_current_version

log = logging.getLogger(__name__)

INTERIM_DIR = "interim"
PROCESSED_DIR = "processed"
STATE_DIR = "state"


def run_all(
    spark: SparkSession,
    source: str,
    output: str,
    encoder: TextEncoder,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    headers: str = "english",
    stop_after_split: bool = False,
) -> list[str]:
    """Build features from workbooks, skipping any stage that has already completed with the same inputs.

    Under ``output``, the split is written to ``interim``, features to ``processed`` and fitted state to ``state``.
    Returns the directories built in this run.
    """
    built_dirs = []
    inputs = split_inputs(spark, source, test_share, seed, headers)
    interim = _get_completed_version(spark, f"{output}/{INTERIM_DIR}", inputs)
    if interim is None:
        interim = split_workbooks(
            spark, source, f"{output}/{INTERIM_DIR}", test_share, seed, headers
        )
        built_dirs.append(INTERIM_DIR)
    if stop_after_split:
        return built_dirs

    inputs = {**inputs, "split": interim.name, "encoder": encoder.fingerprint(spark)}
    processed = _get_completed_version(spark, f"{output}/{PROCESSED_DIR}", inputs)
    if processed is None or not _is_state_current(
        spark, processed, f"{output}/{STATE_DIR}"
    ):
        records_df = open_with_sides(spark, interim.folder)
        publish_features(
            records_df,
            f"{output}/{PROCESSED_DIR}",
            f"{output}/{STATE_DIR}",
            encoder,
            inputs=inputs,
        )
        built_dirs.append(PROCESSED_DIR)
    return built_dirs


def _is_state_current(
    spark: SparkSession, features_version: Version, state_dir: str
) -> bool:
    """Return whether the fitted state behind ``features_version`` is loadable and still the latest."""
    try:
        FeatureModel.load_with(spark, features_version.notes["state"])
        return latest_state(spark, state_dir) == features_version.notes["state"]
    except StateError as exc:
        log.warning("%s", exc)
        return False


def _get_completed_version(
    spark: SparkSession, stage_dir: str, inputs: dict
) -> Version | None:
    version = find_current_version(spark, stage_dir)
    if version is None or version.notes.get("inputs") != inputs:
        return None
    log.info("%s is up to date", version.path)
    return version
