"""Helpers for comparing query results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-6

# Very small values matter in these columns, so they are compared without an absolute tolerance.
_RELATIVE_TOLERANCE_COLUMNS = {"p_value", "density", "height"}


def to_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table if isinstance(table, list) else table.to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow()).to_pylist()


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows in any order, comparing floats within a tolerance."""
    actual, expected = (
        sorted(to_rows(table), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(
                actual_row[name],
                expected_row[name],
                0 if name in _RELATIVE_TOLERANCE_COLUMNS else TOLERANCE,
            )
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: dict) -> str:
    def is_exact(value) -> bool:
        return (
            all(map(is_exact, value))
            if isinstance(value, list)
            else not isinstance(value, float)
        )

    values = [(name, value) for name, value in sorted(row.items()) if is_exact(value)]
    return repr(
        [
            (name, value.astimezone(UTC) if isinstance(value, datetime) else value)
            for name, value in values
        ]
    )


def _is_close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, abs_tol) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=abs_tol)
    return actual == expected
