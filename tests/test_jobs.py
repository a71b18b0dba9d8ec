"""Tests for batch job outputs and for how jobs behave when rerun or stopped."""

import csv
from pathlib import Path

import pytest

from tests.support import samples
from tests.support.frames import to_sorted_tuples
from visitprep import cli
from visitprep.jobs import full_run, reports
from visitprep.queries.files import MERGE_RECORD_FEED_SQL
from visitprep.queries.shared import load_word_encoder
from visitprep.schema import SHEET_SCHEMA, SchemaError
from visitprep.sources.tables import read_records, table_path
from visitprep.sources.versions import get_current_version


def read_header(csv_dir: str) -> list[str]:
    headers = []
    for path in Path(csv_dir).glob("*.csv"):
        with path.open(newline="") as csv_file:
            headers.append(next(csv.reader(csv_file)))
    assert headers.count(headers[0]) == len(headers)
    return headers[0]


@pytest.fixture(scope="module")
def source(odd_dir) -> str:
    return table_path(odd_dir, "treatment_records")


@pytest.fixture(scope="module")
def encoder(spark, odd_dir):
    return load_word_encoder(spark, odd_dir)


def test_new_input_file_invalidates_split(spark, encoder, tmp_path):
    def run_split():
        return full_run.run_all(
            spark,
            f"{tmp_path}/inbox",
            f"{tmp_path}/output",
            encoder,
            stop_after_split=True,
        )

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.xlsx").write_bytes(
        samples.build_workbook([list(SHEET_SCHEMA), [1]])
    )
    assert (run_split(), run_split()) == (["interim"], [])
    (tmp_path / "inbox/b.xlsx").write_bytes(
        samples.build_workbook([list(SHEET_SCHEMA), [2]])
    )
    assert run_split() == ["interim"]


@pytest.mark.parametrize("job", [reports.explore])
def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, odd_dir, tmp_path, job
):
    read_records(spark, odd_dir).selectExpr(
        "* EXCEPT (sex, age)", "string(age) AS age"
    ).write.parquet(f"{tmp_path}/in")
    with pytest.raises(
        SchemaError, match="age is string, expected bigint; sex is absent"
    ):
        job(spark, f"{tmp_path}/in", f"{tmp_path}/output")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"visitprep {command}" in capsys.readouterr().out
