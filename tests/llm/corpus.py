"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from visitprep.runtime.local import create_small_dataframe

# Input column names that could collide with an operator's output or temporary columns.
CONFLICTING_COLUMNS = (
    "_work",
    "_work_",
    "row",
    "key",
    "score",
    "features",
    "found",
    "digest",
    "size",
    "n_hit",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t \r\n",
    "x",
    "İß 梦 🙂 é",
    "a\0b",
    "one two three four",
    "ONE  two\nthree\tfour ",
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate a pseudorandom word sequence that is distinct for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgklmnprst", k=2)) + rng.choice(["an", "eo", "ilu"])
        for _ in range(n_words)
    ]


def text_of(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(
    df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    assert len(set(df.columns)) == len(df.columns)
    preserved_columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert {tuple(row[name] for name in preserved_columns) for row in df.collect()} == {
        tuple(preserved_columns)
    }


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def write_texts(
    data_dir: Path, table_name: str, id_column: str, rows: Iterable[tuple]
) -> None:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        data_dir / f"{table_name}.parquet",
    )


def run_duckdb_query(sql: str, data_dir: str | Path) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return to_sorted_tuples(connection.sql(sql).fetchall())
