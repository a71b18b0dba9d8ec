"""Helpers for adding results to a DataFrame without accidental column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from visitprep.runtime.scratch import Measured


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    struct_col = unused_column_name(df)
    struct_df = df.withColumn(struct_col, struct)
    return struct_df.withColumns(
        {
            field: col(struct_col)[field]
            for field in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def broadcast_if_small(table: Measured) -> DataFrame:
    """Add a broadcast hint if the table's measured size allows it, otherwise a sort-merge join hint."""
    return broadcast(table.frame) if table.can_broadcast else table.frame.hint("merge")


def left_join_as_struct(
    df: DataFrame, table: Measured, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left-join per-document results as one struct column, and return the joined DataFrame and that column's name.

    :param join_keys: maps each join key in ``table`` to the expression on ``df`` that it must equal.
    """
    struct_col = unused_column_name(df)
    struct_df = broadcast_if_small(
        table.viewed_as(table.frame.select(F.struct("*").alias(struct_col)))
    )
    return (
        df.join(
            struct_df,
            [col(struct_col)[key] == value for key, value in join_keys.items()],
            "left",
        ),
        struct_col,
    )
