"""Grouped train/test splits that keep all rows of an entity in the same split.

Entities are ordered by ``md5("<seed>:<entity>")``, and those up to a cutoff form the test set. Once the
cutoff is known, a row's split is a column expression, so it needs no join and is unaffected by skew.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from visitprep.functions.sql import as_column, quote_identifier
from visitprep.runtime.parallel import run_concurrently

SIDE = "side"
TRAIN = "train"
TEST = "test"
SIDES = (TRAIN, TEST)

# Number of leading hex digits of a digest that fit in a bigint.
_DRAW_DIGITS = 15
_BUCKETS_PER_DOUBLING = 256


@dataclass(frozen=True)
class EntitySplit:
    """The inclusive cutoff of the test set: a digest and, where needed, an entity to break ties on that digest."""

    entity: str
    seed: int
    last_digest: str
    last_entity: Any = None

    def side(self) -> Column:
        digest = expr(_digest(self.entity, self.seed))
        is_test = digest <= self.last_digest
        if self.last_entity is not None:
            is_test &= (as_column(self.entity) <= self.last_entity) | (
                digest != self.last_digest
            )
        return when(is_test, TEST).otherwise(TRAIN)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``side`` column with each row's split."""
        return rows.withColumn(SIDE, self.side())


def hash_split(entity_col: str, test_share: float = 0.3, seed: int = 42) -> EntitySplit:
    """Put about ``test_share`` of the entities in the test set. No data is read, so assignments never change."""
    return EntitySplit(
        entity_col, seed, _max_digest_with_prefix(_expected_hash_cutoff(test_share))
    )


def exact_split(
    rows: DataFrame, entity_col: str, test_share: float = 0.3, seed: int = 42
) -> EntitySplit:
    """Put exactly ``test_share`` of the entities in ``rows``, rounded up, in the test set without a global sort.

    Digests are uniform, so the cutoff is close to its expected value. Entities are counted in buckets that narrow
    towards that value. There are at most about 30,000 buckets, and the one containing the cutoff holds about a thousand
    entities per trillion. Only that bucket is sorted, and only if its min and max do not determine the cutoff.
    """
    entity_digests = (
        rows.select(as_column(entity_col))
        .distinct()
        .selectExpr(f"{_digest(entity_col, seed)} AS _digest", "*")
    )
    offset = f"(draw - {_expected_hash_cutoff(test_share)})"
    buckets = (
        entity_digests.selectExpr(
            f"bigint(conv(left(_digest, {_DRAW_DIGITS}), 16, 10)) AS draw"
        )
        .groupBy(
            expr(
                f"int(sign({offset}) * log2(abs({offset}) + 1) * {_BUCKETS_PER_DOUBLING}) AS bucket"
            )
        )
        .agg(expr("min(draw) AS low"), expr("max(draw) AS high"), expr("count(*) AS n"))
        .toArrow()
        .sort_by("bucket")
    )
    bucket_sizes = buckets["n"].to_numpy()
    n_test = math.ceil(_to_fraction(test_share) * int(bucket_sizes.sum()))
    if n_test == 0:
        return EntitySplit(entity_col, seed, "")

    cutoff_bucket = int(bucket_sizes.cumsum().searchsorted(n_test))
    rank_in_bucket = n_test - int(bucket_sizes[:cutoff_bucket].sum())
    low, high = (buckets[bound][cutoff_bucket].as_py() for bound in ("low", "high"))
    if rank_in_bucket == bucket_sizes[cutoff_bucket]:
        return EntitySplit(entity_col, seed, _max_digest_with_prefix(high))
    if bucket_sizes[cutoff_bucket] == 2 and low < high:
        return EntitySplit(entity_col, seed, _max_digest_with_prefix(low))
    bucket_entities = entity_digests.filter(
        f"_digest <= '{_max_digest_with_prefix(high)}' AND _digest >= '{low:0{_DRAW_DIGITS}x}'"
    )
    return EntitySplit(
        entity_col,
        seed,
        *bucket_entities.orderBy("_digest", quote_identifier(entity_col))
        .offset(rank_in_bucket - 1)
        .first(),
    )


def filter_split(rows: DataFrame, side: str) -> DataFrame:
    """Return the rows in the given split."""
    return rows.filter(col(SIDE) == side)


def write_by_side(rows: DataFrame, path: str) -> None:
    """Write a Parquet table partitioned by ``side``, avoiding the per-task sort that ``partitionBy`` requires."""

    def write_split(side: str) -> None:
        filter_split(rows, side).drop(SIDE).write.parquet(
            f"{path}/{SIDE}={side}", compression="zstd"
        )

    run_concurrently(rows.sparkSession, *(partial(write_split, side) for side in SIDES))


def _digest(entity_col: str, seed: int) -> str:
    return f"md5(concat_ws(':', '{seed:d}', string({quote_identifier(entity_col)})))"


def _to_fraction(share: float) -> Fraction:
    """Convert ``share`` to an exact fraction, so floating-point error cannot round 0.3 of 10 up to 4."""
    if not 0 < share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


def _expected_hash_cutoff(share: float) -> int:
    return int(_to_fraction(share) * 16**_DRAW_DIGITS)


def _max_digest_with_prefix(prefix: int) -> str:
    return f"{prefix:0{_DRAW_DIGITS}x}".ljust(32, "f")
