"""Deduplicate lines that repeat across documents, such as menus, footers and disclaimers.

A first pass builds two Bloom filters, for line hashes seen at least once and at least twice. Only lines that match the
second filter are shuffled, as digests, to confirm the duplicate and choose the document that keeps the line. Bloom
filters have no false negatives, so their size affects shuffle volume but never which lines are dropped.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    split,
    transform,
    xxhash64,
)

from visitprep.functions.sql import as_column
from visitprep.llm.arrays import text_slices, encode_utf8
from visitprep.llm.frames import left_join_as_struct, unused_column_name
from visitprep.operators.joins import lookup_join
from visitprep.runtime.scratch import Measured, measure, stage

MIN_KEY_CHARS = 10
MAX_FILTER_BYTES = 64 << 20

_LINES_PER_WORD = 4
_BITS_PER_LINE = 4
_SHARD_WORDS = 1 << 14


def dedup_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_KEY_CHARS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the document with the smallest integer id.

    Lines are split on ``\\n`` and compared by a normalized key: the line with leading and trailing ASCII whitespace
    stripped and A-Z lowercased. Lines that repeat only within a single document are kept.

    Every row is returned, regardless of length. Null or empty text counts as one empty line and is left unchanged.
    Rows that share an id count as one document, and rows with a null id are excluded from deduplication. Empty input
    returns no rows.

    :param min_chars: lines whose key has fewer code points than this are always kept.
    :param max_filter_bytes: maximum size of each Bloom filter, and therefore of the broadcast. Two bytes per line give
        a false positive rate below 1%; a saturated filter makes every line a candidate.
    :param counts: whether to add ``n_lines`` (before deduplication) and ``n_dropped``, overwriting any existing columns
        with those names.
    """
    join_keys = {
        "doc_id": as_column(doc_id).cast("bigint"),
        "version": xxhash64(as_column(text)),
    }
    source = docs.select(
        *(column.alias(name) for name, column in join_keys.items()),
        as_column(text).alias("text")
    )
    lines_to_drop = _find_lines_to_drop(
        source.filter("doc_id IS NOT NULL"), min_chars, max_filter_bytes
    )

    joined, match_col = left_join_as_struct(docs, lines_to_drop, **join_keys)
    lines_col = unused_column_name(joined)
    dropped_indices = col(match_col)["lines"]
    n_lines = coalesce(array_size(lines_col), lit(1))
    retained_indices = array_except(sequence(lit(0), n_lines - 1), dropped_indices)
    deduped_text = array_join(
        transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
    )
    output_columns = {text: coalesce(deduped_text, as_column(text))}
    if counts:
        output_columns["n_lines"] = n_lines.cast("bigint")
        output_columns["n_dropped"] = coalesce(
            array_size(dropped_indices), lit(0)
        ).cast("bigint")
    return (
        joined.withColumn(lines_col, _split_lines(as_column(text)))
        .withColumns(output_columns)
        .drop(match_col, lines_col)
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _find_lines_to_drop(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> Measured:
    """Return the indices of the ``lines`` to drop for each affected text."""
    candidates = stage(
        find_candidate_duplicates(
            docs,
            build_duplicate_bloom_filter(docs, min_chars, max_filter_bytes),
            min_chars,
        )
    )
    id_ranges = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    canonical_ids = measure(id_ranges.filter("keeper < last").drop("last"))
    duplicates = lookup_join(
        candidates, canonical_ids, ["digest"], spread_by="doc_id", how="inner"
    ).filter("doc_id <> keeper")
    return measure(
        duplicates.groupBy("doc_id", "version").agg(collect_set("line").alias("lines"))
    )


def build_duplicate_bloom_filter(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> np.ndarray:
    """Build a Bloom filter, as an array of 64-bit words, of the line keys that occur in two or more rows.

    Each task builds its own pair of filters, which are then merged incrementally, shard by shard.
    """
    n_lines = docs.agg(F.sum(array_size(_split_lines(col("text"))))).first()[0] or 0
    n_words = max(1, min(n_lines // _LINES_PER_WORD, max_filter_bytes // 8))

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = filters = np.zeros((2, n_words), np.uint64)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                keys = [
                    key
                    for text in encode_utf8(batch["text"][row_slice])
                    for key in set(_line_keys(text, min_chars).values())
                ]
                hashes, counts = np.unique(_hash_keys(keys), return_counts=True)
                word_indices, bitmasks = _bloom_probes(hashes, n_words)
                is_repeated = (counts > 1) | (
                    (seen_once[word_indices] & bitmasks) == bitmasks
                )
                np.bitwise_or.at(
                    seen_twice, word_indices[is_repeated], bitmasks[is_repeated]
                )
                np.bitwise_or.at(seen_once, word_indices, bitmasks)
        for start in range(0, n_words, _SHARD_WORDS):
            shard = filters[:, start : start + _SHARD_WORDS]
            if shard.any():
                yield pa.record_batch(
                    {"start": [start], "bits": [zstandard.compress(shard.tobytes(), 1)]}
                )

    def merge_shards(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once = seen_twice = np.uint64(0)
        for batch in batches:
            for compressed in batch["bits"]:
                partial_once, partial_twice = np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.uint64
                ).reshape(2, -1)
                seen_once, seen_twice = (
                    seen_once | partial_once,
                    seen_twice | partial_twice | (seen_once & partial_once),
                )
        yield pa.record_batch(
            {"start": [group_key[0].as_py()], "bits": [seen_twice.tobytes()]}
        )

    schema = "start bigint, bits binary"
    bloom_filter = np.zeros(n_words, np.uint64)
    shards = (
        docs.select("text")
        .mapInArrow(build_partition_filters, schema)
        .groupBy("start")
        .applyInArrow(merge_shards, schema)
    )
    for start, bits in shards.collect():
        bloom_filter[start : start + _SHARD_WORDS] = np.frombuffer(bits, np.uint64)
    return bloom_filter


def find_candidate_duplicates(
    docs: DataFrame, bloom_filter: np.ndarray, min_chars: int
) -> DataFrame:
    """Return the location and SHA-256 key digest of every line that matches the Bloom filter."""
    bloom_filter_bc = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                keys_by_row = [
                    _line_keys(text, min_chars)
                    for text in encode_utf8(batch["text"][row_slice])
                ]
                keys = [key for row_keys in keys_by_row for key in row_keys.values()]
                word_indices, bitmasks = _bloom_probes(
                    _hash_keys(keys), len(bloom_filter_bc.value)
                )
                candidate_indices = np.flatnonzero(
                    (bloom_filter_bc.value[word_indices] & bitmasks) == bitmasks
                )
                row_indices = np.repeat(
                    np.arange(len(keys_by_row)),
                    [len(row_keys) for row_keys in keys_by_row],
                )
                line_indices = np.fromiter(
                    (line_index for row_keys in keys_by_row for line_index in row_keys),
                    np.int32,
                )
                digests = pa.array(
                    [hashlib.sha256(keys[i]).digest() for i in candidate_indices],
                    pa.binary(),
                )
                candidates = (
                    batch[row_slice]
                    .select(["doc_id", "version"])
                    .take(row_indices[candidate_indices])
                )
                yield candidates.append_column(
                    "line", pa.array(line_indices[candidate_indices])
                ).append_column("digest", digests)

    return docs.mapInArrow(
        probe_filter, "doc_id bigint, version bigint, line int, digest binary"
    )


def _line_keys(text: bytes, min_chars: int) -> dict[int, bytes]:
    """Map line indices to normalized keys, skipping keys shorter than ``min_chars``."""
    keys = enumerate(map(bytes.strip, text.lower().split(b"\n")))
    return {
        i: key
        for i, key in keys
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
    }


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _bloom_probes(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's filter word index and bitmask. All bits share one word, so a probe is one memory access."""
    bitmasks = np.zeros_like(hashes)
    for probe in range(_BITS_PER_LINE):
        bitmasks |= np.uint64(1) << ((hashes >> (6 * probe)) & 63)
    return ((hashes >> 24) % n_words).astype(np.int64), bitmasks
