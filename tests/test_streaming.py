"""Tests that streaming jobs match the batch results regardless of message order, batching, duplicates or restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import samples
from tests.support.compare import assert_same_rows
from tests.support.definitions import get_expected_results
from tests.support.frames import to_sorted_tuples
from visitprep.queries.shared import fit_and_save_model
from visitprep.sources.growing import AppendTable
from visitprep.sources.tables import read_records
from visitprep.streaming import features, lookups, monitors
from visitprep.streaming.arrivals import STATE_STORE_PROVIDER_KEY, stream_feed


@pytest.fixture(scope="module")
def streams(spark, odd_dir) -> dict:
    """Map each job name to a pair of functions that start its stream and read its output table."""
    state = fit_and_save_model(spark, odd_dir)
    records_df = read_records(spark, odd_dir)
    return {
        "apply_features": (
            lambda feed_df, output_dir: features.apply_features(
                feed_df, state, output_dir
            ),
            lambda output_dir: features.feature_table(spark, output_dir).read(),
        ),
        "entity_profile": (
            lambda feed_df, output_dir: lookups.start_profile_upserts(
                feed_df, records_df, output_dir
            ),
            lambda output_dir: lookups.read_profiles(spark, output_dir),
        ),
        "dedup_rows": (
            lookups.follow_distinct_records,
            lambda output_dir: lookups.distinct_record_table(spark, output_dir).read(),
        ),
        "missing_by_day": (
            monitors.watch_missing_values,
            lambda output_dir: monitors.read_missing_values(spark, output_dir),
        ),
        "label_prevalence": (
            monitors.watch_label_prevalence,
            lambda output_dir: monitors.prevalence_table(spark, output_dir).read(),
        ),
    }


def backdate(path: str | Path) -> None:
    one_year_ago = time.time() - 365 * 86_400
    os.utime(path, (one_year_ago, one_year_ago))


@pytest.mark.parametrize(
    "job",
    [
        "apply_features",
        "entity_profile",
        "dedup_rows",
        "missing_by_day",
        "label_prevalence",
    ],
)
def test_stream_handles_late_duplicates_and_crash_after_write(
    spark, odd_dir, streams, tmp_path, monkeypatch, job
):
    start_stream, read_output = streams[job]
    expected = get_expected_results(odd_dir)
    reversed_messages = expected.messages[::-1]

    def write_feed_file(name: str, messages: list[dict]) -> str:
        return samples.write_table(
            tmp_path / "feed" / f"{name}.parquet", "record_feed", messages
        )

    def run_stream() -> None:
        start_stream(
            stream_feed(spark, f"{tmp_path}/feed", maxFilesPerTrigger=1),
            f"{tmp_path}/job",
        ).awaitTermination()

    def add_and_crash(*args, add=AppendTable.add, **kwargs):
        add(*args, **kwargs)
        raise OSError("power cut")

    write_feed_file("first", reversed_messages[:50])
    run_stream()
    write_feed_file("second", reversed_messages[30:100] * 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendTable, "add", add_and_crash)
        run_stream()
    backdate(write_feed_file("third", reversed_messages[90:] + reversed_messages[:5]))
    run_stream()

    assert_same_rows(
        read_output(f"{tmp_path}/job"), list(getattr(expected, f"stream_{job}")())
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_messages_without_minutes_are_quarantined_once(
    spark, odd_dir, streams, tmp_path
):
    message = get_expected_results(odd_dir).messages[0] | {"duration": "20 dk"}
    feed_path = samples.write_table(
        tmp_path / "feed.parquet", "record_feed", [message, message]
    )
    start_stream, read_output = streams["apply_features"]
    start_stream(stream_feed(spark, feed_path), f"{tmp_path}/job").awaitTermination()
    quarantined_df = features.quarantine_table(spark, f"{tmp_path}/job").read()
    assert to_sorted_tuples(quarantined_df.select("message_id", "problem")) == [
        (message["message_id"], "no_minutes")
    ]
    assert read_output(f"{tmp_path}/job").isEmpty()


def test_resumed_feature_stream_uses_original_fitted_state(
    spark, odd_dir, streams, tmp_path
):
    expected = get_expected_results(odd_dir)
    start_stream, read_output = streams["apply_features"]
    samples.write_table(
        tmp_path / "feed/first.parquet", "record_feed", expected.messages[:80]
    )
    start_stream(
        stream_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/job"
    ).awaitTermination()
    samples.write_table(
        tmp_path / "feed/second.parquet", "record_feed", expected.messages[80:]
    )
    features.apply_features(
        stream_feed(spark, f"{tmp_path}/feed"), "other state", f"{tmp_path}/job"
    ).awaitTermination()
    assert_same_rows(
        read_output(f"{tmp_path}/job"), list(expected.stream_apply_features())
    )
