"""Detect benchmark contamination in training documents and remove the matching spans or documents.

The benchmark's word n-grams are broadcast as a hash set. Every document n-gram is looked up in it, and candidate
matches are verified word by word to rule out hash collisions. The corpus is scanned without a shuffle.

A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. An n-gram is ``window``
consecutive words of a benchmark item; a shorter item is a single n-gram and an item without words is ignored. A
document word is a *hit* if it falls inside any matching n-gram.

Null and empty texts have no words. Each row is evaluated independently, regardless of length, so duplicate rows get
identical results. Item IDs are deduplicated; an item with a null ID produces hits but is not listed. An empty
benchmark produces no hits, and an empty corpus produces no rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    expr,
    length,
    lit,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from visitprep.functions.sql import as_column
from visitprep.llm.arrays import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    text_udf,
    encode_utf8,
    make_translation_table,
)
from visitprep.llm.frames import unused_column_name, expand_struct
from visitprep.operators.ranking import running_total
from visitprep.runtime.scratch import measure, stage

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BENCHMARK_CHUNK_BYTES = 8 << 20

_TRANSLATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_PREFILTER_BITS = 24
_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "stop", "first_word", "n_words")]
)
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


class Decontaminator:
    """Checks documents for n-gram overlap with a benchmark that has ``item_id`` and ``text`` columns.

    :param window: n-gram size, in words.
    :param min_hit_percent: minimum percentage of hit words in a contaminated document. At least one hit is required.
    :param portion_bytes: maximum size of a benchmark chunk to collect and broadcast, to within one item. A larger
        benchmark requires one corpus scan per chunk and gives the same result.
    """

    def __init__(
        self,
        benchmark_df: DataFrame,
        window: int = WINDOW_WORDS,
        min_hit_percent: int = MIN_HIT_PERCENT,
        portion_bytes: int = BENCHMARK_CHUNK_BYTES,
    ) -> None:
        self._items = measure(
            benchmark_df.select(col("item_id").cast("string"), "text")
        )
        self._window = window
        self._min_hit_percent = min_hit_percent
        self._portion_bytes = portion_bytes

    def scan(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add contamination columns, replacing any existing columns with the same names.

        Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings), ``contaminated`` and ``spans``. A span is a maximal
        run of hit words, with character offsets ``[start, stop)`` and a ``first_word`` index, all zero-based.
        """
        overlap_df, overlap_col = self._with_overlap(docs_df, text_col)
        return expand_struct(
            overlap_df,
            col(overlap_col).withField(
                "contaminated", self._contaminated(col(overlap_col))
            ),
        ).drop(overlap_col)

    def drop_documents(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out contaminated documents, leaving the remaining rows unchanged."""
        overlap_df, overlap_col = self._with_overlap(docs_df, text_col)
        return overlap_df.where(~self._contaminated(col(overlap_col))).drop(overlap_col)

    def remove_spans(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Remove matched spans from the text, keeping all rows. Nulls are preserved."""
        overlap_df, overlap_col = self._with_overlap(docs_df, text_col)
        text = as_column(text_col)
        spans = col(overlap_col)["spans"]
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(text))
        cleaned = array_join(
            zip_with(
                starts, stops, lambda start, stop: text.substr(start + 1, stop - start)
            ),
            "",
        )
        return overlap_df.withColumn(text_col, when(text.isNotNull(), cleaned)).drop(
            overlap_col
        )

    def _contaminated(self, overlap: Column) -> Column:
        return (overlap["n_hit"] > 0) & (
            100 * overlap["n_hit"] >= self._min_hit_percent * overlap["n_words"]
        )

    def _with_overlap(self, docs_df: DataFrame, text_col: str) -> tuple[DataFrame, str]:
        overlap_col = unused_column_name(docs_df)
        docs_df = docs_df.withColumn(
            overlap_col, lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
        )
        for chunk_idx, chunk_df in enumerate(self._portions()):
            if chunk_idx:
                docs_df = stage(docs_df)
            docs_df = docs_df.withColumn(
                overlap_col,
                self._overlap_with(chunk_df, as_column(text_col), col(overlap_col)),
            )
        return docs_df, overlap_col

    def _portions(self) -> list[DataFrame]:
        if self._items.n_bytes <= self._portion_bytes:
            return [self._items.frame]
        item_bytes = expr(
            "coalesce(octet_length(text), 0) + coalesce(octet_length(item_id), 0) + 1"
        )
        cumulative_df = stage(
            running_total(self._items, [], ["item_id", "text"], item_bytes)
        )
        n_chunks = math.ceil(cumulative_df.first()["total"] / self._portion_bytes)
        return [
            cumulative_df.where(
                f"(through - 1) DIV {self._portion_bytes} = {chunk_idx}"
            )
            for chunk_idx in range(n_chunks)
        ]

    def _overlap_with(
        self, items_df: DataFrame, text: Column, previous_overlap: Column
    ) -> Column:
        items_table = items_df.select("item_id", "text").toArrow()
        broadcast_index = items_df.sparkSession.sparkContext.broadcast(
            _build_window_index(items_table, self._window)
        )

        def benchmark_overlap(texts: pa.Array, previous_overlaps: pa.Array) -> pa.Array:
            return _compute_overlap(
                broadcast_index.value, encode_utf8(texts), previous_overlaps.to_pylist()
            )

        return text_udf(benchmark_overlap, _OVERLAP_TYPE)(text, previous_overlap)


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build a hash-sorted inverted index from distinct n-grams to items per width, plus a shared bitmap prefilter."""
    words = Words(encode_utf8(items["text"]), _TRANSLATION_TABLE)
    all_starts, widths, _ = words.windows(window)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    by_width = {}
    for width in np.unique(widths).tolist():
        starts = all_starts[widths == width]
        starts = starts[np.argsort(words.hashes(starts, width))]
        hashes = words.hashes(starts, width)
        is_first = run_start_mask(hashes)
        repeats = np.flatnonzero(~is_first)
        is_first[repeats] = ~_windows_equal(
            words.values, starts[repeats], words.values, starts[repeats - 1], width
        )
        posting_offsets = np.append(np.flatnonzero(is_first), len(starts))
        by_width[width] = (
            hashes[is_first],
            starts[is_first],
            posting_offsets,
            words.text_of(starts).astype(np.int32),
        )
        prefilter[hashes >> (64 - _PREFILTER_BITS)] = True
    return {
        "words": words.values,
        "ids": items["item_id"].to_pylist(),
        "sieve": np.packbits(prefilter, bitorder="little"),
        "by_width": by_width,
    }


def _windows_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(width):
        is_equal &= pc.equal(
            left.take(left_starts + offset), right.take(right_starts + offset)
        ).to_numpy(zero_copy_only=False)
    return is_equal


def _find_window_matches(
    index: dict, words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and benchmark n-gram ID of each verified match of the given width."""
    benchmark_hashes, benchmark_starts, _, _ = index["by_width"][width]
    hashes = words.hashes(np.arange(len(words) - width + 1), width)
    slots = (hashes >> (64 - _PREFILTER_BITS)).astype(np.int32)
    starts = np.flatnonzero((index["sieve"][slots >> 3] >> (slots & 7)) & 1)
    starts = starts[words.text_of(starts) == words.text_of(starts + width - 1)]
    low = np.searchsorted(benchmark_hashes, hashes[starts])
    high = np.searchsorted(benchmark_hashes, hashes[starts], side="right")
    starts = np.repeat(starts, high - low)
    ngram_ids = concat_ranges(low, high - low)
    is_match = _windows_equal(
        words.values, starts, index["words"], benchmark_starts[ngram_ids], width
    )
    return starts[is_match], ngram_ids[is_match]


def _compute_overlap(
    index: dict, texts: list[bytes], previous_overlaps: list[dict | None]
) -> pa.Array:
    """Compute each text's overlap with one benchmark chunk and merge it with the results of previous chunks."""
    words = Words(texts, _TRANSLATION_TABLE)
    hit_mask = np.zeros(len(words), bool)
    item_ids = defaultdict(set)
    for width, (_, _, posting_offsets, postings) in index["by_width"].items():
        starts, ngram_ids = _find_window_matches(index, words, width)
        for offset in range(width):
            hit_mask[starts + offset] = True
        for row, ngram_id in set(
            zip(words.text_of(starts).tolist(), ngram_ids.tolist())
        ):
            item_ids[row].update(
                index["ids"][item]
                for item in postings[
                    posting_offsets[ngram_id] : posting_offsets[ngram_id + 1]
                ]
            )

    results = []
    for row, previous in enumerate(previous_overlaps):
        row_mask = hit_mask[words.offsets[row] : words.offsets[row + 1]]
        if previous:
            item_ids[row].update(previous["item_ids"])
            for span in previous["spans"]:
                row_mask[span["first_word"] : span["first_word"] + span["n_words"]] = (
                    True
                )
        n_hit = np.count_nonzero(row_mask)
        spans = (
            list(_iter_matched_spans(texts[row], *words.byte_ranges(row), row_mask))
            if n_hit
            else []
        )
        results.append((len(row_mask), n_hit, sorted(item_ids[row] - {None}), spans))
    return pa.array(results, _OVERLAP_TYPE)


def _iter_matched_spans(
    text: bytes, starts: np.ndarray, stops: np.ndarray, hit_mask: np.ndarray
) -> Iterator[tuple[int, ...]]:
    char_offsets = lengths_to_offsets((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    for first_word, stop_word in np.flatnonzero(
        np.diff(hit_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        yield char_offsets[starts[first_word]], char_offsets[
            stops[stop_word - 1]
        ], first_word, stop_word - first_word
