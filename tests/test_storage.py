"""Tests for versioned output, append and upsert tables, and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.frames import table, to_sorted_tuples
from visitprep.runtime import files, scratch
from visitprep.runtime.parallel import run_concurrently
from visitprep.sources import growing, versions
from visitprep.sources.growing import AppendTable, UpsertTable


def test_only_committed_version_becomes_current(spark, tmp_path):
    output_dir = str(tmp_path / "out [1]")
    with pytest.raises(versions.NoPublishedVersionError):
        versions.get_current_version(spark, output_dir)
    with versions.publish(spark, output_dir, run=1) as first:
        pass
    with pytest.raises(KeyboardInterrupt), versions.publish(
        spark, output_dir, run=2
    ) as aborted:
        files.write_json(spark, aborted / "half.json", {})
        raise KeyboardInterrupt
    assert versions.get_current_version(spark, output_dir) == first
    with versions.publish(spark, output_dir, run=3) as third:
        assert not files.exists(spark, third.path)
    assert versions.get_current_version(spark, output_dir).notes == {"run": 3}
    assert versions.list_superseded_versions(spark, output_dir) == [
        first.path,
        aborted.path,
    ]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    for _ in range(2):
        with versions.publish(spark, str(tmp_path)) as version:
            spark.range(1).write.parquet(version / "rows")
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_upserts_are_compacted_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(growing, "MAX_PARTS", 3)
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], {"best": "max(best)"})
    upsert_table.add(
        spark.range(50_000).selectExpr("id AS key", "2L AS best"), is_reduced=True
    )
    for step in range(5):
        upsert_table.add(
            table(
                spark,
                "key bigint, best bigint",
                [(step, step), (None, -step), (None, -9)],
            )
        )
    parts = versions.get_current_version(spark, str(tmp_path)).notes["uses"]
    assert len(parts) <= 3 and "version-00000001" in parts
    assert upsert_table.read().count() == 50_001
    assert to_sorted_tuples(upsert_table.read().filter("best <> 2")) == [
        (None, 0),
        (3, 3),
        (4, 4),
    ]
    assert (
        not {
            Path(path).name
            for path in versions.list_superseded_versions(spark, str(tmp_path))
        }
        & parts.keys()
    )


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path))
    append_table.add(spark.range(2), batch_id=0)
    append_table.add(spark.range(2), batch_id=0)
    with pytest.raises(PySparkException):
        append_table.add(
            spark.range(2, 99).filter("assert_true(id < 90) IS NULL"), batch_id=1
        )
    assert to_sorted_tuples(append_table.read()) == [(0,), (1,)]
    append_table.add(spark.range(2, 3), batch_id=1)
    assert to_sorted_tuples(append_table.read()) == [(0,), (1,), (2,)]


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    (path,) = scratch.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def make_stub_session(
    master: str, conf: dict, checkpoint_dirs: list[str]
) -> SimpleNamespace:
    """Create a stub session whose checkpoint directory is the last entry in ``checkpoint_dirs``."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session(master, {}, []))


def test_configured_checkpoint_dir_is_used_and_set_only_once():
    checkpoint_dirs = ["file:/elsewhere"]
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}, checkpoint_dirs
    )
    assert (
        scratch.get_checkpoint_dir(session)
        == scratch.get_checkpoint_dir(session)
        == "hdfs:///shared/"
    )
    assert len(checkpoint_dirs) == 2


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(scratch.get_checkpoint_dir(make_stub_session("local[2]", {}, []))).parent
        == tmp_path
    )


def test_concurrent_jobs_inherit_local_properties_and_propagate_errors(spark):
    spark.sparkContext.setLocalProperty("purpose", "nightly")
    assert run_concurrently(
        spark, lambda: 1, lambda: spark.sparkContext.getLocalProperty("purpose")
    ) == [1, "nightly"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize("files_written", [0, 1, 2])
def test_publish_both_is_atomic_at_every_failure_point(
    spark, tmp_path, monkeypatch, files_written
):
    def publish_pair() -> None:
        with versions.publish_both(spark, f"{tmp_path}/features", f"{tmp_path}/state"):
            pass

    def write_or_fail(
        *args, write=files.write_json, allowed_writes=iter(range(files_written))
    ):
        if next(allowed_writes, None) is None:
            raise OSError("power cut")
        write(*args)

    publish_pair()
    monkeypatch.setattr(files, "write_json", write_or_fail)
    with pytest.raises(OSError, match="power cut"):
        publish_pair()
    version_names = {
        versions.get_current_version(spark, f"{tmp_path}/{subdir}").name
        for subdir in ("features", "state")
    }
    assert version_names == {
        "version-00000002" if files_written == 2 else "version-00000001"
    }
