"""Approximate statistics from bounded-size sketches, for tables where exact results are too expensive.

Only sketches are shuffled, never raw values. They are merged in two phases because a large table has too many input
partitions for a single task to merge all the sketches of a group.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, spark_partition_id, when, xxhash64

from visitprep.functions.labels import split_labels
from visitprep.functions.numbers import is_finite
from visitprep.functions.sql import (
    quote_identifiers,
    as_column,
    literal,
    quote_identifier,
)
from visitprep.operators.distributions import fence_expressions
from visitprep.operators.joins import lookup_join
from visitprep.operators.reshape import unpivot_columns
from visitprep.runtime.limits import shuffle_partitions
from visitprep.runtime.scratch import measure

# KLL sketch size. Gives a quantile rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


class _TwoPhaseAggregate(NamedTuple):
    """A partial SQL aggregate and the final aggregate that merges it, with ``{}`` as the partial result placeholder."""

    of_rows: str
    combined: str


def estimate_profile(df: DataFrame, precision: int = 15) -> DataFrame:
    """Return the exact ``n_rows`` and ``n_missing`` and the approximate ``n_distinct`` for each column.

    :param precision: the standard error is about ``1.04 / sqrt(2 ** precision)``, 0.6% by default.
    """

    def build_aggregates(name: str) -> dict[str, _TwoPhaseAggregate]:
        return {
            "n_rows": _count_aggregate("*"),
            "n_present": _count_aggregate(quote_identifier(name)),
            "estimate": _distinct_count_sketch(name, precision),
        }

    return _aggregate_columns(
        _hash_columns(df, df.columns), build_aggregates
    ).selectExpr(
        "column_name",
        "n_rows",
        "n_rows - n_present AS n_missing",
        "least(estimate, n_present) AS n_distinct",
    )


def estimate_prevalence(
    df: DataFrame, columns: Sequence[str], entity_col: str, precision: int = 13
) -> DataFrame:
    """Return the exact ``mentions`` and approximate ``n_entities`` for each label in comma-separated columns.

    Sketches are built per distinct cell value and then merged per label, which avoids splitting the list in every row.

    :param precision: see :func:`estimate_profile`; the default gives a standard error of 1.1%.
    """
    aggregates = {
        "mentions": _count_aggregate("*"),
        "n_entities": _distinct_count_sketch(entity_col, precision),
    }
    cells = unpivot_columns(
        _hash_columns(df, [entity_col]), columns, "cell", keep=[entity_col]
    ).filter("cell IS NOT NULL")
    # Spark uses sort-based aggregation for this many sketches, and a leading hash key halves the time it takes.
    per_cell = _partial_aggregate(
        cells.withColumn("_hash", xxhash64("cell")),
        ["_hash", "column_name", "cell"],
        aggregates,
    )
    exploded = per_cell.withColumn("label", explode(split_labels("cell")))
    per_label = _final_aggregate(exploded, ["column_name", "label"], aggregates)
    return per_label.withColumn("n_entities", least("n_entities", "mentions"))


def estimate_percentiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the count ``n`` and percentile ``estimate`` of the finite values, one row per column and ``pct``.

    Columns without finite values are omitted. The 100th percentile is exact.
    """

    def build_aggregates(name: str) -> dict[str, _TwoPhaseAggregate]:
        return {
            "n": _count_aggregate(quote_identifier(name)),
            "highest": _TwoPhaseAggregate(f"max({quote_identifier(name)})", "max({})"),
            "sketch": _quantile_sketch(name),
        }

    finite_cols = (
        when(is_finite(name), as_column(name).cast("double")).alias(name)
        for name in df.columns
    )
    return (
        _aggregate_columns(df.select(*finite_cols), build_aggregates)
        .filter("n > 0")
        .withColumn(
            "estimates", _quantiles([percentile / 100 for percentile in percentiles])
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, pct)",
        )
        .selectExpr(
            "column_name",
            "pct",
            "n",
            "if(pct = 100, highest, estimates[place]) AS estimate",
        )
    )


def estimate_fences(
    df: DataFrame, value_col: str, group_cols: Sequence[str], spread_by: str
) -> DataFrame:
    """Return approximate quartiles, their IQR fences and the exact count outside the fences for each non-null group."""
    keys = quote_identifiers(group_cols)
    valid_df = df.filter(is_finite(value_col)).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    sketches = _aggregate(
        valid_df,
        group_cols,
        {"n": _count_aggregate("*"), "sketch": _quantile_sketch(value_col)},
    )
    quartiles = sketches.withColumn("q", _quantiles([0.25, 0.75]))
    # The estimates are non-deterministic, so materialize them before comparing any values against them.
    fences = measure(
        quartiles.selectExpr(
            *keys, "n", "q[0] AS q1", "q[1] AS q3", *fence_expressions("q[0]", "q[1]")
        )
    )
    return (
        lookup_join(valid_df, fences, group_cols, spread_by, "inner")
        .groupBy(*quote_identifiers(fences.frame.columns))
        .agg(
            F.expr(
                f"count_if({quote_identifier(value_col)} NOT BETWEEN low_fence AND high_fence) AS n_outliers"
            )
        )
    )


def _aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, _TwoPhaseAggregate],
) -> DataFrame:
    return _final_aggregate(
        _partial_aggregate(df, group_cols, aggregates), group_cols, aggregates
    )


def _partial_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, _TwoPhaseAggregate],
) -> DataFrame:
    """Compute partial aggregates per group, salted by input partition id."""
    salted = df.withColumn(
        "_bundle", spark_partition_id() % shuffle_partitions(df.sparkSession)
    )
    agg_exprs = (
        F.expr(f"{aggregate.of_rows} AS {name}")
        for name, aggregate in aggregates.items()
    )
    return salted.groupBy(*quote_identifiers(group_cols), "_bundle").agg(*agg_exprs)


def _final_aggregate(
    partials: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, _TwoPhaseAggregate],
) -> DataFrame:
    agg_exprs = (
        F.expr(f"{aggregate.combined.format(name)} AS {name}")
        for name, aggregate in aggregates.items()
    )
    return partials.groupBy(*quote_identifiers(group_cols)).agg(*agg_exprs)


def _aggregate_columns(
    df: DataFrame, build_aggregates: Callable[[str], Mapping[str, _TwoPhaseAggregate]]
) -> DataFrame:
    """Return one row of aggregates per column. A single wide aggregation is much faster than unpivoting first."""
    aggregates, structs = {}, []
    for index, column in enumerate(df.columns):
        column_aggregates = build_aggregates(column)
        aggregates |= {
            f"{name}_{index}": aggregate
            for name, aggregate in column_aggregates.items()
        }
        fields = ", ".join(f"{name}_{index} AS {name}" for name in column_aggregates)
        structs.append(f"struct({literal(column)} AS column_name, {fields})")
    return _aggregate(df, [], aggregates).selectExpr(
        f"inline(array({', '.join(structs)}))"
    )


def _count_aggregate(expr: str) -> _TwoPhaseAggregate:
    return _TwoPhaseAggregate(f"count({expr})", "coalesce(sum({}), 0)")


def _hash_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash non-null values so the HLL sketch can count any type, including the empty strings it would skip."""
    template = "if({0} IS NULL, NULL, xxhash64({0}))"
    return df.withColumns(
        {name: F.expr(template.format(quote_identifier(name))) for name in columns}
    )


def _distinct_count_sketch(hash_col: str, precision: int) -> _TwoPhaseAggregate:
    return _TwoPhaseAggregate(
        f"hll_sketch_agg({quote_identifier(hash_col)}, {precision:d})",
        "hll_sketch_estimate(hll_union_agg({}))",
    )


def _quantile_sketch(column: str) -> _TwoPhaseAggregate:
    size = QUANTILE_SKETCH_SIZE
    return _TwoPhaseAggregate(
        f"kll_sketch_agg_double(double({quote_identifier(column)}), {size})",
        f"kll_merge_agg_double({{}}, {size})",
    )


def _quantiles(probabilities: Sequence[float]) -> Column:
    return F.expr(
        f"kll_sketch_get_quantile_double(sketch, array({', '.join(f'{probability}D' for probability in probabilities)}))"
    )
