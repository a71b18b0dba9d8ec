"""Row and entity counts by category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from visitprep.functions.sql import (
    quote_identifiers,
    literal,
    quote_identifier,
    row_count,
)
from visitprep.operators.joins import lookup_join
from visitprep.operators.ranking import add_rank
from visitprep.operators.reshape import unpivot_columns
from visitprep.operators.split import SIDE, SIDES
from visitprep.runtime.scratch import measure


def count_categories(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows (or sum weights) as ``n`` per ``column_name`` and non-null ``category``. Fill nulls to count them."""
    long_df = unpivot_columns(
        df, columns, "category", keep=[weight] if weight else []
    ).filter("category IS NOT NULL")
    return long_df.groupBy("column_name", "category").agg(
        expr(f"{row_count(weight)} AS n")
    )


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Add a ``place`` rank to :func:`count_categories` output, by descending count with ties broken by category."""
    ranked = add_rank(counts, ["column_name"], [desc("n"), "category"])
    return ranked.withColumn("place", col("place").cast("int"))


def add_group_totals(
    counts: DataFrame, group_cols: Sequence[str], salt_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add each group's sums as ``total_<column>``, without shuffling a whole group into one task.

    :param salt_by: a column that identifies rows within a group, used to salt hot keys.
    """
    measured = measure(counts)
    sums = [
        expr(
            f"sum({quote_identifier(column)}) AS {quote_identifier('total_' + column)}"
        )
        for column in sum_cols
    ]
    totals = measured.frame.groupBy(*quote_identifiers(group_cols)).agg(*sums)
    return lookup_join(measured.frame, measured.reduced_to(totals), group_cols, salt_by)


def crosstabs(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]], weight: str | None = None
) -> DataFrame:
    """Compute long-format contingency tables in a single pass. Each pair excludes rows where either column is null.

    :param weight: optional column of frequency weights.
    """
    structs_sql = ", ".join(
        f"struct({literal(a)} AS column_a, {literal(b)} AS column_b, "
        f"string({quote_identifier(a)}) AS value_a, string({quote_identifier(b)}) AS value_b)"
        for a, b in column_pairs
    )
    return (
        df.selectExpr(
            f"{quote_identifier(weight) if weight else 1} AS n",
            f"inline(array({structs_sql}))",
        )
        .filter("value_a IS NOT NULL AND value_b IS NOT NULL")
        .groupBy("column_a", "column_b", "value_a", "value_b")
        .agg(expr("sum(n) AS n"))
    )


def pivot_counts(
    df: DataFrame, index_col: str, pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """Return a wide contingency table with a row per ``index_col`` value and a column per given ``pivot_col`` value."""
    counts = crosstabs(df, [(index_col, pivot_col)])
    return (
        counts.groupBy("value_a")
        .pivot("value_b", list(values))
        .sum("n")
        .fillna(0)
        .withColumnRenamed("value_a", index_col)
    )


def compare_splits(df: DataFrame, entity_col: str, columns: Sequence[str]) -> DataFrame:
    """Return each split's row count, entity count and row percentage per ``column_name`` and ``category``."""
    entity_counts = (
        unpivot_columns(df, columns, "category", keep=[entity_col, SIDE])
        .groupBy("column_name", "category", SIDE, quote_identifier(entity_col))
        .agg(expr("count(*) AS n"))
    )
    counts = entity_counts.groupBy("column_name", "category").agg(
        *(
            expr(f"sum(if({SIDE} = '{split}', n, 0)) AS {split}_rows")
            for split in SIDES
        ),
        *(expr(f"count_if({SIDE} = '{split}') AS {split}_entities") for split in SIDES),
    )
    return add_group_totals(
        counts, ["column_name"], "category", [f"{split}_rows" for split in SIDES]
    ).selectExpr(
        *counts.columns,
        *(
            f"try_divide(100D * {split}_rows, total_{split}_rows) AS {split}_pct"
            for split in SIDES
        ),
    )
