"""Aggregate to one row per entity and join the results back to the original rows.

``order_col`` is a unique, non-null column of any sortable type that defines row order. Every aggregate here uses
partial aggregation before the shuffle, so a skewed entity with a third of all rows costs no more than the others.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from visitprep.functions.batches import deduplicate_within_batch, is_first_in_batch
from visitprep.functions.sql import quote_identifiers, literal, quote_identifier
from visitprep.operators.joins import SALT_COLUMN, lookup_join
from visitprep.operators.reshape import unpivot_columns
from visitprep.runtime.parallel import repartition_by_row_count, num_tasks_for_rows
from visitprep.runtime.scratch import Measured, measure

ROWS_PER_CHUNK = 65_536


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, n_rows: int = 0
) -> DataFrame:
    """Return the first row for each key, preserving its null values. Null keys form one group.

    Columns are aggregated separately so that unused ones can be pruned. Spark sorts a task's entire input for these
    aggregates, so rows that are not the first for their key within a batch are filtered out beforehand.

    :param n_rows: the row count, if known, used to size the partitions.
    """
    candidates = repartition_by_row_count(
        df.filter(
            is_first_in_batch(quote_identifiers(keys), quote_identifier(order_col))
        ),
        keys,
        n_rows,
    )
    value_cols = (name for name in df.columns if name not in keys)
    return _reduce(
        candidates,
        keys,
        {
            name: f"min_by({quote_identifier(name)}, {quote_identifier(order_col)})"
            for name in value_cols
        },
    )


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``. Tied rows must be exact duplicates."""
    return _reduce(
        df,
        keys,
        last_value_exprs([name for name in df.columns if name not in keys], order_cols),
    )


def last_value_exprs(
    columns: Sequence[str], order_cols: Sequence[str]
) -> dict[str, str]:
    """Build SQL aggregates that select each column from the last row by ``order_cols``. Nulls sort first."""
    last_row_expr = f"max_by(struct({', '.join(quote_identifiers(columns))}), struct({', '.join(quote_identifiers(order_cols))}))"
    return {name: f"{last_row_expr}.{quote_identifier(name)}" for name in columns}


def _reduce(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, str]
) -> DataFrame:
    agg_exprs = [
        F.expr(f"{aggregate} AS {quote_identifier(name)}")
        for name, aggregate in aggregates.items()
    ]
    return (
        df.groupBy(*quote_identifiers(keys))
        .agg(*agg_exprs)
        .selectExpr(*quote_identifiers(df.columns))
    )


def repartition_for_dedup(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` for a duplicate-insensitive aggregate, sizing tasks by the source row count ``n_rows``."""
    if num_tasks_for_rows(df.sparkSession, n_rows) <= 1:
        return df
    return repartition_by_row_count(deduplicate_within_batch(df), keys, n_rows)


def merge_equal_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping the first row and adding the count as ``n_rows``."""
    dedup_cols = quote_identifiers(name for name in df.columns if name != order_col)
    min_order = F.expr(
        f"min({quote_identifier(order_col)}) AS {quote_identifier(order_col)}"
    )
    deduplicated = df.groupBy(*dedup_cols).agg(min_order, F.expr("count(*) AS n_rows"))
    return deduplicated.selectExpr(*quote_identifiers(df.columns), "n_rows")


def first_non_null_values(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per entity with the first non-null value of each column, selected independently."""
    agg_exprs = [
        F.expr(
            f"min_by({name}, {quote_identifier(order_col)}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in quote_identifiers(columns)
    ]
    return df.groupBy(*quote_identifiers(keys)).agg(*agg_exprs)


def colocate_entity_values(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column_exprs: Mapping[str, Column],
) -> DataFrame:
    """Partition values by entity so :func:`aggregate_entity_values` gives the same result without another shuffle.

    Within each batch, only the first occurrence of a value per entity is kept, and rows with no values left are
    dropped. A skewed entity therefore shuffles only its distinct values from each batch.

    :param column_exprs: maps each column to its replacement expression, which must depend only on that column.
    """
    keys, order_col = quote_identifiers(keys), quote_identifier(order_col)
    dedup_exprs = (
        when(is_first_in_batch([*keys, quote_identifier(name)], order_col), expr).alias(
            name
        )
        for name, expr in column_exprs.items()
    )
    return (
        df.select(*keys, order_col, *dedup_exprs)
        .dropna("all", subset=quote_identifiers(column_exprs))
        .repartition(*keys)
    )


def aggregate_entity_values(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    listed: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    """Aggregate string columns per entity, omitting entities that have only null values.

    ``listed`` columns return their distinct non-null values, comma-joined in order of first occurrence, and
    ``first`` columns return the first such value. Values are deduplicated before the per-entity aggregation, so a
    task holds no more text than it returns.
    """
    distinct_values = (
        unpivot_columns(df, [*listed, *first], "cell", keep=[*keys, order_col])
        .filter("cell IS NOT NULL")
        .groupBy(*quote_identifiers(keys), "column_name", "cell")
        .agg(F.expr(f"min({quote_identifier(order_col)}) AS seen"))
    )
    aggregates = {
        **dict.fromkeys(listed, "listagg(cell, ',') WITHIN GROUP (ORDER BY seen)"),
        **dict.fromkeys(first, "min_by(cell, seen)"),
    }
    agg_exprs = [
        F.expr(
            f"{aggregate} FILTER (WHERE column_name = {literal(name)}) AS {quote_identifier(name)}"
        )
        for name, aggregate in aggregates.items()
    ]
    return distinct_values.groupBy(*quote_identifiers(keys)).agg(*agg_exprs)


def fill_from_lookup(
    df: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    order_col: str,
    fill: Sequence[str] = (),
    replace: Sequence[str] = (),
    keys_like: DataFrame | None = None,
    with_portion: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Fill or overwrite columns from a lookup table with one row per key.

    ``fill`` columns use the lookup value only where they are null. ``replace`` columns always use it, so they become
    null for unmatched keys. Rows with a null key and columns missing from either side are unchanged.
    ``keys_like``, ``with_portion`` and ``packed`` are passed to :func:`lookup_join`.
    """
    common_cols = [
        name
        for name in (*fill, *replace)
        if name in df.columns and name in lookup.frame.columns
    ]
    aliases = {
        quote_identifier(name): f"_offered_{index}"
        for index, name in enumerate(common_cols)
    }
    lookup_df = lookup.frame.selectExpr(
        *quote_identifiers(keys),
        *(f"{name} AS {alias}" for name, alias in aliases.items()),
    )
    # Null out the values that will be replaced to avoid shuffling them.
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in quote_identifiers(keys))
    nulled_cols = {
        name: F.expr(f"if({has_key}, NULL, {quote_identifier(name)})")
        for name in replace
        if name in common_cols
    }
    joined = lookup_join(
        df.withColumns(nulled_cols),
        lookup.viewed_as(lookup_df),
        keys,
        order_col,
        "left",
        keys_like,
        with_portion,
        packed,
    )
    coalesce_exprs = {
        name: f"coalesce({name}, {alias}) AS {name}" for name, alias in aliases.items()
    }
    output_cols = (
        name for name in joined.columns if name in df.columns or name == SALT_COLUMN
    )
    return joined.selectExpr(
        *(coalesce_exprs.get(name, name) for name in quote_identifiers(output_cols))
    )


def consolidate_values(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each value with its entity's comma-joined distinct values: ``b``, null, ``a,b``, ``b`` become ``b,a,b``."""
    return fill_from_lookup(
        df,
        measure(aggregate_entity_values(df, keys, order_col, columns)),
        keys,
        order_col,
        replace=columns,
    )


def fill_from_entity(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the entity's first non-null value, which may come from an earlier or a later row."""
    lookup = measure(first_non_null_values(df, keys, order_col, columns))
    return fill_from_lookup(df, lookup, keys, order_col, fill=columns)


def concat_in_order(
    df: DataFrame, keys: Sequence[str], order_col: str, column: str
) -> DataFrame:
    """Comma-join a column's non-null values per key, keeping duplicates, and add the row count as ``n_rows``.

    ``order_col`` must be an integer column. Its range is split into chunks that are aggregated separately and then
    concatenated, so a single task receives only a large group's partial strings rather than all of its rows.
    """
    keys = quote_identifiers(keys)
    column = quote_identifier(column)
    order_col = quote_identifier(order_col)
    return (
        df.groupBy(*keys, F.expr(f"{order_col} DIV {ROWS_PER_CHUNK} AS _stretch"))
        .agg(
            F.expr(
                f"listagg({column}, ',') WITHIN GROUP (ORDER BY {order_col}) AS _piece"
            ),
            F.expr("count(*) AS _n"),
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                f"listagg(_piece, ',') WITHIN GROUP (ORDER BY _stretch) AS {column}"
            ),
            F.expr("sum(_n) AS n_rows"),
        )
    )
