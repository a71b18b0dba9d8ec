import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import to_sorted_tuples
from visitprep.llm import queries
from visitprep.llm.sharding import assign_shards, find_shard_boundaries, write_shards
from visitprep.runtime.local import create_small_dataframe


@cache
def smallest_capacity(sizes: tuple[int, ...], n_shards: int) -> int:
    if n_shards == 1 or not sizes:
        return sum(sizes)
    return min(
        max(sum(sizes[:split]), smallest_capacity(sizes[split:], n_shards - 1))
        for split in range(1, len(sizes) + 1)
    )


def create_weighted_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id bigint, family int, weight bigint"
    )


def assert_slots_are_contiguous(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(1, 50), max_size=12), st.integers(1, 5))
def test_shard_boundaries_are_optimal(sizes, n_shards):
    offsets = [0, *accumulate(sizes)]
    extents = list(pairwise(offsets))
    boundaries = find_shard_boundaries(
        lambda offset, _: extents[bisect_right(offsets, offset) - 1],
        offsets[-1],
        max([0, *sizes]),
        n_shards,
    )
    assert len(boundaries) < n_shards and set(boundaries) <= set(offsets)
    assert max(
        stop - start for start, stop in pairwise([0, *boundaries, offsets[-1]])
    ) == smallest_capacity(tuple(sizes), n_shards)


def test_balances_sample_documents_without_python_udfs(spark, medium_dir, capsys):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    sharded_df = queries.balanced_shards(spark, medium_dir)
    rows, sizes = sharded_df.collect(), Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_slots_are_contiguous(rows)
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_small_page_span_produces_optimal_ordered_shards(strained_spark):
    rows = [(n, n * n % 41, 1 + n * 37 % 29) for n in range(120)]
    assignments = (
        assign_shards(
            create_weighted_df(strained_spark, rows),
            4,
            "weight",
            "family",
            page_span=16,
        )
        .orderBy("shard", "slot")
        .collect()
    )
    assert [tuple(row)[:3] for row in assignments] == sorted(
        rows, key=lambda row: (row[1], row[0])
    )
    group_weights = tuple(
        sum(row[2] for row in rows if row[1] == group_key)
        for group_key in sorted({row[1] for row in rows})
    )
    assert max(
        sum(row.weight for row in assignments if row.shard == shard)
        for shard in range(4)
    ) == smallest_capacity(group_weights, 4)


def test_handles_skewed_group_nulls_and_duplicate_rows(spark, tmp_path):
    rows = [
        (None, None, None),
        (1, None, 0),
        *[(2, 5, 10)] * 300,
        *((n, n, 10) for n in range(10, 410)),
    ]
    sharded_df = assign_shards(create_weighted_df(spark, rows), 8, "weight", "family")
    assignments = sharded_df.collect()
    assert Counter(row.shard for row in assignments) == dict(
        enumerate([2, 300, 67, 67, 67, 67, 67, 65])
    )
    assert_slots_are_contiguous(assignments)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == to_sorted_tuples(assignments)


def test_handles_edge_case_texts_empty_table_and_conflicting_columns(spark, tmp_path):
    corpus.write_texts(
        tmp_path, "documents", "doc_id", [(1, None), (2, ""), (3, "é" * 2_000_000)]
    )
    assert to_sorted_tuples(
        queries.balanced_shards(spark, str(tmp_path)).select("doc_id", "size")
    ) == [(1, 1), (2, 1), (3, 4_000_001)]
    assert (
        assign_shards(create_weighted_df(spark, []), 3, "weight", "family").collect()
        == []
    )
    conflicting_df = corpus.with_conflicting_columns(
        create_weighted_df(spark, [(1, 1, 1)])
    ).selectExpr("*", "'old' AS shard")
    corpus.assert_conflicting_columns_preserved(
        assign_shards(conflicting_df, 3, "weight", "family")
    )
