"""Skew-aware joins between a large DataFrame and a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from visitprep.functions.sql import quote_identifiers, quote_identifier
from visitprep.operators.packing import pack_texts, unpack_texts
from visitprep.runtime.limits import shuffle_partitions
from visitprep.runtime.local import create_small_dataframe
from visitprep.runtime.parallel import num_tasks_for_rows
from visitprep.runtime.scratch import Measured, checkpoint, measure

HOT_KEY_SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_TASK = 8

SALT_COLUMN = "_portion"


def lookup_join(
    df: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
    include_salt: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup`` onto ``df``. Null keys never match.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled and hot keys are
    salted: their rows are split into buckets in proportion to their count, and their lookup rows are replicated to
    each bucket. The number of tasks scales with the row count so that each task can sort its partition in memory.

    :param spread_by: a column of ``df`` that varies within a key. The salt is derived from its hash rather than a
        random number, so a row goes to the same partition when a stage is retried.
    :param how: ``"left"`` or ``"inner"``.
    :param keys_like: a DataFrame with the same keys as ``df`` that is cheaper to scan for hot keys.
    :param include_salt: if the join is salted, add each row's salt as ``SALT_COLUMN``. After a shuffle join,
        grouping by the keys, that column and any others needs no further shuffle.
    :param packed: pack the string columns of ``df`` into one for the shuffle. Worthwhile if the caller goes on to
        use all rows and columns.
    """
    keys = list(keys)
    output_cols = quote_identifiers(
        [*df.columns, *(name for name in lookup.frame.columns if name not in keys)]
    )
    if lookup.can_broadcast:
        return df.join(broadcast(lookup.frame), keys, how).selectExpr(*output_cols)

    key_hash = hash_keys(df, keys)
    buckets_by_key, n_rows = hot_keys(df if keys_like is None else keys_like, key_hash)
    string_cols = [
        name
        for name, dtype in df.dtypes
        if packed and dtype == "string" and name not in (*keys, spread_by)
    ]
    df = pack_texts(df, string_cols)
    if not buckets_by_key:
        return unpack_texts(
            _merge_join(df, lookup.frame, keys, how, n_rows), string_cols
        ).selectExpr(*output_cols)

    hot_keys_df = broadcast(
        create_small_dataframe(
            df.sparkSession, buckets_by_key.items(), "_key bigint, _ways bigint"
        )
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.withColumn("_key", key_hash).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_key", "_ways")

    salted_df = add_salt(
        df, f"pmod(xxhash64({quote_identifier(spread_by)}), coalesce(_ways, 1))"
    )
    replicated_df = add_salt(
        lookup.frame, "explode(sequence(0L, coalesce(_ways, 1) - 1))"
    )
    salt_cols = [f"_salt AS {SALT_COLUMN}"] if include_salt else []
    return unpack_texts(
        _merge_join(salted_df, replicated_df, [*keys, "_salt"], how, n_rows),
        string_cols,
    ).selectExpr(*output_cols, *salt_cols)


def hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``df``, so hashes match across differently typed tables."""
    dtypes = dict(df.dtypes)
    return expr(
        f"xxhash64({', '.join(f'CAST({quote_identifier(key)} AS {dtypes[key]})' for key in keys)})"
    )


def _merge_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, n_rows: int
) -> DataFrame:
    spark = df.sparkSession
    n_tasks = num_tasks_for_rows(spark, n_rows)
    default_partitions = shuffle_partitions(spark)
    # Without an explicit repartition, Spark may coalesce the shuffle partitions down to one per core.
    if n_tasks > min(default_partitions, spark.sparkContext.defaultParallelism):
        df, lookup_df = (
            side_df.repartition(
                max(n_tasks, default_partitions), *quote_identifiers(keys)
            )
            for side_df in (df, lookup_df)
        )
    return df.join(lookup_df.hint("merge"), keys, how)


def prefilter_lookup(
    source: Measured, lookup: Measured, keys: Sequence[str]
) -> Measured:
    """Filter a large lookup table to the keys in ``source`` without a shuffle, if ``source`` can be broadcast."""
    if lookup.can_broadcast or not source.can_broadcast:
        return lookup
    keys_df = source.frame.selectExpr(*quote_identifiers(keys))
    return measure(lookup.frame.join(broadcast(keys_df), list(keys), "left_semi"))


def hot_keys(df: DataFrame, key_hash: Column) -> tuple[dict[int, int], int]:
    """Return the number of salt buckets for each hot key hash, and the estimated total row count.

    A key is hot if its rows exceed one bucket, a fraction of a task's rows. The total number of buckets therefore
    bounds the number of hot keys for any key distribution. Sampling affects only partitioning, never the join result.
    """
    spark = df.sparkSession
    counts_df = (
        df.select(key_hash.alias("key"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    observation = Observation()
    counts_df = checkpoint(counts_df.observe(observation, F.sum("count").alias("n")))
    n_sampled = observation.get["n"] or 0
    n_rows = round(n_sampled / HOT_KEY_SAMPLE_FRACTION)
    n_buckets = SALT_BUCKETS_PER_TASK * max(
        shuffle_partitions(spark), num_tasks_for_rows(spark, n_rows)
    )
    bucket_size = max(n_sampled / n_buckets, 1)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts_df.filter(col("count") > bucket_size).collect()
    }, n_rows
