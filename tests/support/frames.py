"""Helpers for creating and inspecting small test DataFrames."""

import contextlib
import io

from pyspark.sql import Column, DataFrame, SparkSession

from visitprep.runtime.local import create_small_dataframe


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame with multiple partitions so that tests cannot rely on row order."""
    return create_small_dataframe(spark, rows, schema).repartition(3).checkpoint()


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression on the ``cell`` column for each input value."""
    return [
        value
        for (value,) in create_small_dataframe(spark, zip(values), f"cell {data_type}")
        .select(expression)
        .collect()
    ]


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
