"""Missing-value summaries and tests of whether missingness depends on other columns. Only null counts as missing.

The ``weight`` parameter, where accepted, names a column of frequency weights.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, expr, var_pop
from pyspark.sql.types import DoubleType, FloatType

from visitprep.functions.probability import (
    chi_square_tail,
    flush_to_zero,
    two_sided_t_tail,
)
from visitprep.functions.sql import (
    quote_identifiers,
    literal,
    quote_identifier,
    row_count,
)
from visitprep.operators.categories import add_group_totals
from visitprep.operators.profile import NUMBER, TEXT, describe_schema, type_family
from visitprep.operators.reshape import unpivot_columns
from visitprep.runtime.scratch import checkpoint

SIGNIFICANCE_LEVEL = 0.05


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, for data from tools that do not distinguish the two."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {name: expr(f"nanvl({quote_identifier(name)}, NULL)") for name in float_cols}
    )


def to_presence_flags(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Reduce columns not in ``keep`` to true or null, to cut shuffle size when only null counts are needed."""
    flag_cols = (name for name in df.columns if name not in keep)
    return df.withColumns(
        {
            name: expr(f"if({quote_identifier(name)} IS NULL, NULL, true)")
            for name in flag_cols
        }
    )


def flag_missing(df: DataFrame, key: str) -> DataFrame:
    """Return each row's key, a ``missing`` array with 1 for each null non-key column, and ``n_present``."""
    flags = [
        f"int({quote_identifier(name)} IS NULL)" for name in df.columns if name != key
    ]
    return df.selectExpr(
        quote_identifier(key),
        f"array({', '.join(flags)}) AS missing",
        f"{len(flags)} - {' - '.join(flags)} AS n_present",
    )


def count_missing(
    df: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``n_rows`` and ``n_missing`` per group for each remaining column. Supports streaming DataFrames."""
    count_structs = ", ".join(
        f"struct({literal(name)} AS column_name, {row_count(weight)} AS n_rows, "
        f"{row_count(weight, where=f'{quote_identifier(name)} IS NULL')} AS n_missing)"
        for name in df.columns
        if name not in (*group_cols, weight)
    )
    group_cols = quote_identifiers(group_cols)
    return (
        df.groupBy(*group_cols)
        .agg(expr(f"array({count_structs}) AS _tallies"))
        .selectExpr(*group_cols, "inline(_tallies)")
    )


def rank_missing(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rank columns with nulls by descending null count, with percentages rounded half to even at two decimals."""
    # The collected list has at most one entry per column of the schema.
    ranking = expr(
        "array_sort(collect_list(struct(-n_missing AS fewer, column_name, n_rows))) AS ranking"
    )
    return (
        count_missing(df, weight=weight)
        .filter("n_missing > 0")
        .agg(ranking)
        .selectExpr("posexplode(ranking) AS (place, entry)")
        .selectExpr(
            "entry.column_name",
            "-entry.fewer AS n_missing",
            "double(bround(CAST(-100 * entry.fewer AS decimal(19)) / entry.n_rows, 2)) AS pct",
            "place + 1 AS place",
        )
    )


def missing_patterns(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute ``n_rows`` for each observed combination of ``missing`` columns."""
    null_mask = _NullBitmask(df.columns)
    name_exprs = ", ".join(
        f"if({flag} = 1, {literal(name)}, NULL)"
        for name, flag in null_mask.flags.items()
    )
    patterns_df = df.groupBy(*map(expr, null_mask.packed)).agg(
        expr(f"{row_count(weight)} AS n_rows")
    )
    return patterns_df.selectExpr(
        f"array_compact(array({name_exprs})) AS missing", "n_rows"
    )


def correlate_missing(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute pairwise Pearson correlations of null flags, for columns that are null in some rows but not all."""
    names_array = f"array({', '.join(map(literal, df.columns))})"
    return (
        missing_patterns(df, weight)
        .selectExpr("*", f"explode({names_array}) AS column_a")
        .selectExpr(
            "*", f"explode(filter({names_array}, name -> name > column_a)) AS column_b"
        )
        .selectExpr(
            "*",
            "array_contains(missing, column_a) AS a",
            "array_contains(missing, column_b) AS b",
        )
        .groupBy("column_a", "column_b")
        .agg(
            expr("sum(if(a AND b, n_rows, 0)) AS n_both"),
            expr("double(sum(if(a, n_rows, 0))) AS n_a"),
            expr("double(sum(if(b, n_rows, 0))) AS n_b"),
            expr("double(sum(n_rows)) AS n"),
        )
        .selectExpr(
            "*",
            "try_divide(n * n_both - n_a * n_b, sqrt(n_a * (n - n_a) * n_b * (n - n_b))) AS r",
        )
        .filter("r IS NOT NULL")
        .selectExpr(
            "column_a", "column_b", "n_both", "greatest(-1, least(1, r)) AS correlation"
        )
    )


def shares_by_missingness(
    df: DataFrame, columns: Sequence[str], category_col: str
) -> DataFrame:
    """Compute the distribution of non-null ``category_col`` values, split by whether each column is null."""
    flags_df = df.filter(f"{quote_identifier(category_col)} IS NOT NULL").selectExpr(
        quote_identifier(category_col),
        *(f"{name} IS NULL AS {name}" for name in quote_identifiers(columns)),
    )
    counts_df = (
        unpivot_columns(
            flags_df, columns, "is_missing", keep=[category_col], as_text=False
        )
        .groupBy("column_name", "is_missing", quote_identifier(category_col))
        .agg(expr("count(*) AS n"))
    )
    totals_df = add_group_totals(
        counts_df, ["column_name", "is_missing"], category_col, ["n"]
    )
    return totals_df.selectExpr(
        *quote_identifiers(counts_df.columns), "n / total_n AS share"
    )


def chi_square_tests(df: DataFrame) -> DataFrame:
    """Run chi-square tests of independence between each column's missingness and every other string column.

    Each contingency table has two rows, so a value's two cells deviate equally from their expected counts and its
    contribution depends only on its own counts and the marginal totals. Tables of any width can therefore be summed
    in parallel, including zero-count cells. Yates' correction is applied when there is one degree of freedom.
    """
    flags = _NullBitmask(df.columns).flags
    null_count_exprs = ", ".join(f"sum({flag})" for flag in flags.values())
    counts_df = checkpoint(
        _unpivot_with_null_mask(df, TEXT)
        .groupBy("other_column", "value")
        .agg(expr("count(*) AS n_value"), expr(f"array({null_count_exprs}) AS gaps"))
        .drop("value")
    )
    stack_args = ", ".join(
        f"{literal(name)}, gaps[{index}]" for index, name in enumerate(flags)
    )
    contingency_df = counts_df.selectExpr(
        "*", f"stack({len(flags)}, {stack_args}) AS (column_name, lacking)"
    )
    # At most one row per pair of columns, so the schema bounds the broadcast size.
    marginals_df = (
        contingency_df.groupBy("column_name", "other_column")
        .agg(
            expr("sum(n_value) AS n"),
            expr("sum(lacking) AS n_lacking"),
            expr("count(*) - 1 AS dof"),
        )
        .filter("dof > 0 AND n_lacking > 0 AND n_lacking < n")
    )
    deviation = (
        "greatest(abs(lacking - n_value * (n_lacking / n)) - if(dof = 1, 0.5D, 0), 0)"
    )
    return (
        contingency_df.join(broadcast(marginals_df), ["column_name", "other_column"])
        .groupBy("column_name", "other_column", "n", "n_lacking", "dof")
        .agg(
            expr(
                f"sum(pow({deviation}, 2) / n_value) * (n / n_lacking) * (n / (n - n_lacking)) AS statistic"
            )
        )
        .select("column_name", "other_column", "n", "statistic", "dof")
        .withColumn("p_value", chi_square_tail(col("statistic"), col("dof")))
        .withColumn("p_value", flush_to_zero(col("p_value")))
    )


def welch_tests(df: DataFrame) -> DataFrame:
    """Run Welch's t-tests comparing each numeric column's mean between rows where another column is and is not null.

    Both groups need at least two values. If both are constant, the statistic is null and the p-value is 0 for
    different constants and null for equal ones.
    """
    null_mask = _NullBitmask(df.columns)
    stack_args = ", ".join(
        f"{literal(name)}, {flag} = 1" for name, flag in null_mask.flags.items()
    )
    # Compute moments once per null pattern, then pool them per test. The schema bounds the number of patterns.
    aggregations = {
        "k": count,
        "centre": avg,
        "spread": var_pop,
        "low": F.min,
        "high": F.max,
    }
    group_window = "OVER (PARTITION BY column_name, other_column, lacks)"
    pooled_variance = (
        "try_divide(sum(k * (spread + pow(centre - pooled, 2))), sum(k) - 1)"
    )
    group_stats_df = (
        _unpivot_with_null_mask(df, NUMBER)
        .groupBy("other_column", *null_mask.names)
        .agg(
            *(agg_func("value").alias(name) for name, agg_func in aggregations.items())
        )
        .selectExpr(
            "*", f"stack({len(null_mask.flags)}, {stack_args}) AS (column_name, lacks)"
        )
        .selectExpr(
            "*", f"sum(k * centre) {group_window} / sum(k) {group_window} AS pooled"
        )
        .groupBy("column_name", "other_column", "lacks")
        .agg(
            expr("sum(k) AS n"),
            expr("if(min(low) = max(high), min(low), min(pooled)) AS mean"),
            expr(f"if(min(low) = max(high), 0, {pooled_variance} / sum(k)) AS error"),
        )
        .groupBy("column_name", "other_column")
        .agg(
            expr("max(struct(n, mean, error)) FILTER (WHERE lacks) AS a"),
            expr("max(struct(n, mean, error)) FILTER (WHERE NOT lacks) AS b"),
        )
        .filter("a.n >= 2 AND b.n >= 2")
    )
    tests_df = group_stats_df.selectExpr(
        "column_name",
        "other_column",
        "a.n AS n_missing",
        "b.n AS n_present",
        "try_divide(a.mean - b.mean, sqrt(a.error + b.error)) AS statistic",
        "try_divide(pow(a.error + b.error, 2), pow(a.error, 2) / (a.n - 1) + pow(b.error, 2) / (b.n - 1)) AS dof",
        "if(a.mean = b.mean, NULL, 0D) AS p_value",
    )
    return tests_df.withColumn(
        "p_value", coalesce(two_sided_t_tail(col("statistic"), col("dof")), "p_value")
    ).withColumn("p_value", flush_to_zero(col("p_value")))


def screen_missingness(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Return each column's smallest p-value across its chi-square and Welch tests, and whether it is significant.

    This is a screening step rather than a joint test: the p-values are not corrected for multiple comparisons.

    :param exclude: columns, such as keys, not to test missingness against.
    """
    result_cols = ["column_name", "other_column", "p_value"]
    tests_df = (
        chi_square_tests(df)
        .select(*result_cols)
        .unionByName(welch_tests(df).select(*result_cols))
    )
    min_p_values_df = (
        tests_df.filter(~col("other_column").isin(*exclude))
        .groupBy("column_name")
        .agg(expr("count(p_value) AS n_tests"), expr("min(p_value) AS p_value"))
    )
    return (
        describe_schema(df)
        .join(broadcast(min_p_values_df), "column_name", "left")
        .selectExpr(
            "column_name",
            "data_type",
            "int(coalesce(n_tests, 0)) AS n_tests",
            "p_value",
            f"p_value <= {SIGNIFICANCE_LEVEL}D AS not_random",
        )
    )


class _NullBitmask:
    """SQL expressions that pack a row's null flags into integer bitmasks for cheap grouping, and unpack them."""

    _BITS = 63

    def __init__(self, columns: Sequence[str]):
        self.names, self.packed, self.flags = [], [], {}
        for index, chunk in enumerate(batched(columns, self._BITS)):
            name = f"_gaps_{index}"
            bits = (
                f"if({quote_identifier(column)} IS NULL, {1 << bit}L, 0)"
                for bit, column in enumerate(chunk)
            )
            self.names.append(name)
            self.packed.append(f"{' + '.join(bits)} AS {name}")
            self.flags |= {
                column: f"getbit({name}, {bit})" for bit, column in enumerate(chunk)
            }


def _unpivot_with_null_mask(df: DataFrame, family: str) -> DataFrame:
    """Unpivot the columns of one type family to one row per non-null value, with the source row's null bitmask."""
    value_type = "string" if family == TEXT else "double"
    structs = [
        f"struct({literal(field.name)} AS other_column, {value_type}({quote_identifier(field.name)}) AS value)"
        for field in df.schema
        if type_family(field.dataType) == family
    ]
    typed_array = f"CAST(array({', '.join(structs)}) AS array<struct<other_column: string, value: {value_type}>>)"
    return df.selectExpr(
        *_NullBitmask(df.columns).packed, f"inline({typed_array})"
    ).filter("value IS NOT NULL")
