"""Running totals and ranks within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, struct

from visitprep.functions.sql import quote_identifiers
from visitprep.runtime.limits import shuffle_partitions
from visitprep.runtime.scratch import Measured, checkpoint, measure

ROWS_PER_SLICE = 5_000_000


def running_total(
    table: Measured,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``through``, the inclusive cumulative sum of ``weight`` within each group, and the group's ``total``."""
    if table.fits_one_task:
        return _add_window_sums(
            table.frame, quote_identifiers(group_cols), order_by, weight
        )
    return sliced_running_total(table.frame, table.n_rows, group_cols, order_by, weight)


def sliced_running_total(
    df: DataFrame,
    n_rows: int,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Compute :func:`running_total` for about ``n_rows`` rows by summing range partitions independently.

    Only groups that cross a partition boundary need an offset, so the broadcast has at most two rows per partition.
    """
    group_cols = quote_identifiers(group_cols)
    n_partitions = max(shuffle_partitions(df.sparkSession), n_rows // ROWS_PER_SLICE)
    partitioned_df = df.repartitionByRange(n_partitions, *group_cols, *order_by)
    # Range boundaries come from a sample, so checkpoint to keep them stable for all downstream uses.
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("_slice", spark_partition_id())
    )
    join_key = struct(*group_cols, "_slice")
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        checkpointed_df.groupBy(*group_cols, "_slice")
        .agg(F.sum(weight).alias("_own"))
        .select(
            join_key.alias("_part"),
            (F.sum("_own").over(group_window.orderBy("_slice")) - col("_own")).alias(
                "_before"
            ),
            (F.sum("_own").over(group_window) - col("_own")).alias("_elsewhere"),
        )
        .filter("_elsewhere > 0")
    )
    return (
        _add_window_sums(checkpointed_df, ["_slice", *group_cols], order_by, weight)
        .join(broadcast(offsets_df), join_key == col("_part"), "left")
        .selectExpr(
            *quote_identifiers(df.columns),
            "through + coalesce(_before, 0) AS through",
            "total + coalesce(_elsewhere, 0) AS total",
        )
    )


def _add_window_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "through": F.sum(weight).over(running_window),
            "total": F.sum(weight).over(full_window),
        }
    )


def add_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. ``order_by`` must not produce ties."""
    ranked_df = running_total(measure(df), group_cols, order_by, lit(1))
    return ranked_df.drop("total").withColumnRenamed("through", "place")
