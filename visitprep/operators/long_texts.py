"""Similarity join for pairs with a long text on the indexed side.

A long text allows so many edits that no single substring is a selective join key, but many of its trigrams must still
match: a deletion changes at most three, an insertion two, and the rest shift by at most the number of preceding edits
(Gravano et al., 2001). Texts of compatible lengths are cogrouped in blocks of bounded size. Each task indexes one block
by trigram and position, counts the trigrams shared with each probing text, and verifies only candidates with enough
overlap. A text is shuffled once per block it is compared with, and only similar pairs are materialized as rows.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from visitprep.functions.similarity import LcsPattern
from visitprep.operators.joins import lookup_join
from visitprep.runtime.limits import shuffle_partitions
from visitprep.runtime.scratch import measure

LONG_TEXT = 48
BLOCK_LETTERS = 500_000

_GRAM = 3
# Approximate number of position buckets per text. Bucketing bounds the matches between repetitive texts.
_ZONES = 64
_TILE = ["scope", "band", "probing_block", "indexed_block"]


def find_long_text_pairs(
    probing: DataFrame, indexed: DataFrame, threshold: int, spanning: bool
) -> DataFrame:
    """Return ``id``, ``text``, ``other_id`` and ``other_text`` for similar pairs whose indexed text is long.

    :param spanning: treat this as a self-join that only needs enough pairs to preserve the connected components.
    """
    # Length bands are wide enough that similar texts fall in the same or adjacent bands.
    band = f"int(ln(length(text)) / {math.log(1.01 * (200 - threshold) / threshold)}D)"
    min_length = math.ceil(LONG_TEXT * threshold / (200 - threshold))
    sides = {
        "probing": probing.filter(f"length(text) >= {min_length}").selectExpr(
            "scope",
            "id",
            "text",
            f"explode(sequence({band} - {int(not spanning)}, {band} + 1)) AS band",
        ),
        "indexed": indexed.filter(f"length(text) >= {LONG_TEXT}").selectExpr(
            "scope", "id", "text", f"{band} AS band"
        ),
    }
    probing_counts_df, indexed_counts_df = (
        side_df.groupBy("scope", "band").agg(
            expr(f"ceil(sum(length(text)) / {BLOCK_LETTERS}) AS n_{name}")
        )
        for name, side_df in sides.items()
    )
    block_counts = measure(probing_counts_df.join(indexed_counts_df, ["scope", "band"]))

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        tiled_df = lookup_join(
            sides[side], block_counts, ["scope", "band"], "id", "inner"
        ).selectExpr(
            *("scope", "band", "id", "text"),
            f"pmod(xxhash64(id), n_{side}) AS {side}_block",
            f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}_block",
        )
        # Re-alias the columns to avoid ambiguous references in a self-join.
        return (
            tiled_df.toDF(*tiled_df.columns)
            .repartition(shuffle_partitions(probing.sparkSession), *_TILE)
            .groupBy(*_TILE)
        )

    def join_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = _similar_in_tile(
            left["text"].to_pylist(), right["text"].to_pylist(), threshold, spanning
        )
        left_idx, right_idx = np.array(list(pairs), np.int64).reshape(-1, 2).T
        columns = [
            *left.select(["id", "text"]).take(left_idx).columns,
            *right.select(["id", "text"]).take(right_idx).columns,
        ]
        return pa.table(columns, ["id", "text", "other_id", "other_text"])

    schema = f"id {dict(probing.dtypes)['id']}, text string, other_id {dict(indexed.dtypes)['id']}, other_text string"
    tiles = group_by_tile("probing", "indexed").cogroup(
        group_by_tile("indexed", "probing")
    )
    return tiles.applyInArrow(join_tile, schema)


def find_candidates(
    probing_texts: Sequence[str], indexed_texts: Sequence[str], threshold: int
) -> Iterator[np.ndarray]:
    """Yield the candidate indices into ``indexed_texts`` for each probing text, highest overlap first.

    A candidate must share enough trigrams with the probing text at nearby positions.
    """
    lengths = np.array([len(indexed_text) for indexed_text in indexed_texts])
    bucket_width = 1 + lengths.max() // _ZONES
    keys_per_text = [
        np.unique(_trigram_keys(indexed_text, bucket_width))
        for indexed_text in indexed_texts
    ]
    keys = np.concatenate(keys_per_text)
    text_ids = np.repeat(
        np.arange(len(indexed_texts)), [len(text_keys) for text_keys in keys_per_text]
    )
    order = np.argsort(keys)
    keys, text_ids = keys[order], text_ids[order]
    for text in probing_texts:
        min_lcs = -(-(lengths + len(text)) * threshold // 200)
        max_deletions = lengths - min_lcs
        max_insertions = len(text) - min_lcs
        max_ahead = np.maximum(max_deletions, 0) // bucket_width + 1
        max_behind = np.maximum(max_insertions, 0) // bucket_width + 1
        probe_keys, weights = np.unique(
            _trigram_keys(text, bucket_width), return_counts=True
        )
        starts = np.searchsorted(keys, probe_keys - max_behind.max())
        sizes = (
            np.searchsorted(keys, probe_keys + max_ahead.max(), side="right") - starts
        )
        matches = np.arange(sizes.sum()) + np.repeat(
            starts + sizes - sizes.cumsum(), sizes
        )
        matched_ids = text_ids[matches]
        shifts = keys[matches] - np.repeat(probe_keys, sizes)
        in_range = (shifts <= max_ahead[matched_ids]) & (
            -shifts <= max_behind[matched_ids]
        )
        overlap = np.bincount(
            matched_ids, np.repeat(weights, sizes) * in_range, len(indexed_texts)
        )
        min_overlap = min_lcs - (_GRAM - 1) * (max_deletions + max_insertions + 1)
        candidates = np.flatnonzero(
            (max_deletions >= 0) & (max_insertions >= 0) & (overlap >= min_overlap)
        )
        yield candidates[np.argsort(-overlap[candidates], kind="stable")]


def _trigram_keys(text: str, bucket_width: int) -> np.ndarray:
    """Return one key per trigram: its hash plus the index of the position bucket it starts in."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = np.zeros(max(len(code_points) - _GRAM + 1, 0), np.uint64)
    for offset in range(_GRAM):
        hashes = (hashes + code_points[offset : offset + len(hashes)]) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return (hashes >> 2).astype(np.int64) + np.arange(len(hashes)) // bucket_width


def _similar_in_tile(
    probing_texts: list[str], indexed_texts: list[str], threshold: int, spanning: bool
) -> Iterator[tuple[int, int]]:
    if not probing_texts or not indexed_texts:
        return
    components = np.arange(len(indexed_texts))
    for probe_idx, candidates in enumerate(
        find_candidates(probing_texts, indexed_texts, threshold)
    ):
        pattern = LcsPattern(probing_texts[probe_idx])
        merged_component = None
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if indexed_texts[candidate] == pattern.text or pattern.resembles(
                indexed_texts[candidate], threshold
            ):
                yield probe_idx, candidate
                if spanning:
                    merged_component = (
                        components[candidate]
                        if merged_component is None
                        else merged_component
                    )
                    components[components == components[candidate]] = merged_component
                    candidates = candidates[components[candidates] != merged_component]
