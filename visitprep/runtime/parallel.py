"""Parallelism helpers: run independent jobs concurrently and repartition expensive work across all cores."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from visitprep.functions.sql import quote_identifiers
from visitprep.runtime.limits import ROWS_PER_TASK

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so cancelling the group cancels them. An exception is
    raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores if the DataFrame is streaming or has fewer partitions than cores.

    A large table already has enough partitions and is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key)
        if df.isStreaming or df.rdd.getNumPartitions() < n_cores
        else df
    )


def num_tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to process ``n_rows`` rows."""
    return math.ceil(n_rows / ROWS_PER_TASK.of(spark))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the ``n_rows`` source rows to bound partition size.

    A later aggregation on the keys needs no extra shuffle, and the map tasks hold no aggregation state. There is
    no map-side combine, so the caller must reduce the rows of hot keys beforehand.
    """
    spark = df.sparkSession
    n_tasks = num_tasks_for_rows(spark, n_rows)
    if n_tasks <= 1:
        return df
    return df.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism), *quote_identifiers(keys)
    )
