"""What each column of a table holds. Every report reads the table once, however many columns it has."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from visitprep.functions.sql import as_column, quote_identifier
from visitprep.operators.ranking import add_rank
from visitprep.operators.reshape import unpivot_columns
from visitprep.runtime.local import create_small_dataframe
from visitprep.runtime.scratch import checkpoint

TEXT = "text"
NUMBER = "number"


def type_family(kind: DataType) -> str:
    """``text``, ``number``, ``boolean`` or ``other``."""
    families = {StringType: TEXT, NumericType: NUMBER, BooleanType: "boolean"}
    return next(
        (name for base, name in families.items() if isinstance(kind, base)), "other"
    )


def preview(rows: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first rows. They are found from ``order`` alone, which lets Parquet skip the rest of the table."""
    firsts = [
        value
        for (value,) in rows.select(quote_identifier(order))
        .orderBy(quote_identifier(order))
        .limit(n)
        .collect()
    ]
    return (
        rows.filter(as_column(order) <= lit(max(firsts, default=None)))
        .orderBy(quote_identifier(order))
        .limit(n)
    )


def describe_schema(rows: DataFrame) -> DataFrame:
    """One row per column, from the schema alone: ``column_name``, ``column_no``, ``data_type``, ``family``."""
    entries = [
        (field.name, number, field.dataType.simpleString(), type_family(field.dataType))
        for number, field in enumerate(rows.schema, 1)
    ]
    return create_small_dataframe(
        rows.sparkSession,
        entries,
        "column_name string, column_no int, data_type string, family string",
    )


def value_counts(rows: DataFrame) -> DataFrame:
    """``n_rows`` per ``column_name`` and ``cell``, the value as text. Null is a value here."""
    return (
        unpivot_columns(rows, rows.columns, "cell")
        .groupBy("column_name", "cell")
        .agg(expr("count(*) AS n_rows"))
    )


def profile_columns(rows: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """:func:`column_list` with ``n_rows``, ``n_missing`` and the exact ``n_distinct`` non-null values.

    :param counts: the table's :func:`value_counts`, if they are at hand.
    """
    tallies = (
        (value_counts(rows) if counts is None else counts)
        .groupBy("column_name")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_rows) FILTER (WHERE cell IS NULL) AS n_missing"),
            expr("count(cell) AS n_distinct"),
        )
    )
    return (
        describe_schema(rows)
        .join(_broadcast_column_stats(tallies), "column_name", "left")
        .fillna(0)
    )


def classify_columns(
    profile: DataFrame,
    keys: Sequence[str] = (),
    min_numeric: int = 10,
    max_categories: int = 40,
) -> DataFrame:
    """Add ``kind`` to a profile, to decide which summaries and encoders suit each column.

    Text is ``categorical`` up to ``max_categories`` values and ``high_cardinality`` beyond. Numbers are
    ``categorical`` below ``min_numeric`` values and from there ``numeric``, or ``key`` if named in ``keys``.
    """
    kind = (
        when(expr("family = 'other'"), "other")
        .when(
            expr(f"family = '{TEXT}' AND n_distinct > {max_categories:d}"),
            "high_cardinality",
        )
        .when(expr(f"family = '{TEXT}' OR n_distinct < {min_numeric:d}"), "categorical")
        .when(col("column_name").isin(*keys), "key")
        .otherwise("numeric")
    )
    return profile.withColumn("kind", kind)


def summarize_categories(rows: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows and percentage per non-null value of each categorical column. Nulls count in the denominator."""
    counts = checkpoint(value_counts(rows)) if counts is None else counts
    categorical = classify_columns(profile_columns(rows, counts)).filter(
        "kind = 'categorical'"
    )
    return (
        counts.filter("cell IS NOT NULL")
        .join(
            _broadcast_column_stats(
                categorical.selectExpr("column_name", "n_rows AS all_rows")
            ),
            "column_name",
        )
        .selectExpr(
            "column_name",
            "cell AS category",
            "n_rows",
            "100D * n_rows / all_rows AS pct",
        )
    )


def distinct_in_order(rows: DataFrame, order: str) -> DataFrame:
    """Each other column's distinct values as text, null included, numbered in order of first appearance."""
    cells = unpivot_columns(
        rows, [name for name in rows.columns if name != order], "cell", keep=[order]
    )
    firsts = cells.groupBy("column_name", "cell").agg(
        expr(f"min({quote_identifier(order)}) AS first_seen")
    )
    return add_rank(firsts, ["column_name"], ["first_seen"])


def _broadcast_column_stats(table: DataFrame) -> DataFrame:
    """Broadcast a table that has at most one row per column of the schema."""
    return broadcast(table)
