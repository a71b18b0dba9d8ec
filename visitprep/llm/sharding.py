"""Split an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Groups of rows stay in order and are never split. A binary search finds the smallest capacity at which greedy packing
needs no more than the requested number of shards, and that packing determines the shard boundaries.

Cumulative group sizes are stored in a sorted table. Each greedy step only needs the group containing one byte
offset, so the search reads a few bounded pages of that table. No Python runs on the executors.
"""

from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, struct

from visitprep.functions.sql import as_column
from visitprep.operators.ranking import sliced_running_total
from visitprep.runtime.scratch import measure, stage

PAGE_SPAN = 1 << 17

_PAGES_PER_READ = 8
_MAX_CACHED_BOUNDARIES = 2_000_000

Extent = tuple[int, int]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | str,
    group: Column | str,
    order_by: Column | str = "doc_id",
    page_span: int = PAGE_SPAN,
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot`` (the row number within the shard).

    Rows are sorted by ``group`` and then ``order_by``, nulls first, and each shard is a contiguous range of them.
    Nulls form one group. Tied rows, such as duplicates, get consecutive slots. A group is never split across shards,
    whatever its size, although many tasks number its rows. With few groups, trailing shards may be empty.
    Empty input returns no rows.

    :param size: integer weight of each row. Nulls and values below 1 count as 1.
    :param page_span: weight covered by one page of running totals, which also bounds the number of groups per page.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    weight = greatest(as_column(size).cast("bigint"), lit(1)).alias("size")
    sort_keys = as_column(group).alias("key"), as_column(order_by).alias("within")
    measured = measure(df.select(struct("*").alias("row"), weight, *sort_keys))
    group_sizes_df = measured.frame.groupBy("key").agg(F.sum("size").alias("size"))
    cumulative_df = sliced_running_total(
        group_sizes_df, measured.n_rows, [], ["key"], col("size")
    )
    groups_df = stage(
        cumulative_df.selectExpr("key", "through - size AS start", "through AS stop")
    )

    total, max_group_size = groups_df.selectExpr(
        "coalesce(max(stop), 0)", "coalesce(max(stop - start), 0)"
    ).first()
    boundaries = find_shard_boundaries(
        _PagedGroupIndex(groups_df, total, page_span).at,
        total,
        max_group_size,
        n_shards,
    )
    first_keys = (
        groups_df.filter(col("start").isin(boundaries))
        .agg(collect_list("key"))
        .scalar()
    )
    shard = F.size(F.filter("first_keys", lambda key: key <= col("key")))
    sharded_df = measured.frame.withColumn("first_keys", first_keys).select(
        "row", "key", "within", shard.alias("shard")
    )
    numbered_df = sliced_running_total(
        sharded_df, measured.n_rows, ["shard"], ["key", "within"], lit(1)
    )
    output_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("through") - 1)
    )
    return numbered_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet partition per shard. Many tasks can write one shard; each file holds a sorted slot range."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_shard_boundaries(
    lookup_group: Callable[[int, int], Extent],
    total: int,
    max_group_size: int,
    n_shards: int,
) -> list[int]:
    """Return the start offset of every shard after the first, using the smallest feasible capacity.

    If the largest group alone determines that capacity, the search continues below it, giving each oversized group its
    own shard. This leaves the largest shard unchanged and balances the other groups across all remaining shards.

    :param lookup_group: returns the start and stop of the group containing an offset. Its second argument is a
        prefetch hint: the expected stride between subsequent lookups.
    """

    def pack_greedily(capacity: int) -> list[int] | None:
        boundaries = [0]
        while boundaries[-1] < total and len(boundaries) <= n_shards:
            limit = boundaries[-1] + capacity
            start, stop = (
                lookup_group(limit, capacity) if limit < total else (total, total)
            )
            boundaries.append(start if start > boundaries[-1] else stop)
        return boundaries[1:-1] if boundaries[-1] == total else None

    avg_size = -(-total // n_shards)
    low, high = (
        (max(avg_size, max_group_size), avg_size + max_group_size)
        if max_group_size < avg_size or pack_greedily(max_group_size) is None
        else (1, max_group_size)
    )
    while low < high:
        mid = (low + high) // 2
        low, high = (mid + 1, high) if pack_greedily(mid) is None else (low, mid)
    return pack_greedily(high)


class _PagedGroupIndex:
    """Looks up groups by offset using a bounded page cache of group boundaries."""

    def __init__(self, groups_df: DataFrame, total: int, page_span: int) -> None:
        self._groups = groups_df
        self._total = total
        self._span = page_span
        self._pages: dict[int, list[int]] = {}

    def at(self, offset: int, stride: int) -> Extent:
        if offset // self._span not in self._pages:
            prefetch_offsets = range(offset, self._total, stride)[:_PAGES_PER_READ]
            self._read(
                {position // self._span for position in prefetch_offsets}
                - self._pages.keys()
            )
        boundaries = self._pages[offset // self._span]
        index = bisect_right(boundaries, offset)
        return boundaries[index - 1], boundaries[index]

    def _read(self, pages: set[int]) -> None:
        if sum(map(len, self._pages.values())) > _MAX_CACHED_BOUNDARIES:
            self._pages.clear()
        page_ranges = {
            page: (page * self._span, (page + 1) * self._span) for page in pages
        }
        overlap_sql = " OR ".join(
            f"(stop > {low} AND start < {high})" for low, high in page_ranges.values()
        )
        boundaries = sorted(
            {
                offset
                for row in self._groups.filter(overlap_sql)
                .select("start", "stop")
                .collect()
                for offset in row
            }
        )
        for page, (low, high) in page_ranges.items():
            self._pages[page] = boundaries[
                bisect_right(boundaries, low) - 1 : bisect_right(boundaries, high) + 1
            ]
