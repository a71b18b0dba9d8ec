"""Array helpers for the work inside tasks: bounded slices of a batch, words, and hashes of word windows."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Working arrays take some thirty times the text they describe, so a batch is handled this much at a time.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all items, each within ``limit`` plus its first item. There is at least one."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // limit)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *edges.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slices of whole texts that are small enough to work on at once."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def text_udf(
    compute: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """An Arrow UDF of a text column, and any further columns, that calls ``compute`` once per slice."""

    def over_slices(*columns: pa.Array) -> pa.Array:
        parts = (
            compute(*(column[part] for column in columns))
            for part in text_slices(columns[0])
        )
        return pa.concat_arrays(list(parts))

    over_slices.__name__ = compute.__name__
    return arrow_udf(over_slices, from_arrow_type(result))


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Each text as bytes, null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A flag on each value that differs from the one before it."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def scramble(hashes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values after which every bit depends on every other (the SplitMix64 finaliser)."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def make_translation_table(separators: bytes) -> bytes:
    """The byte translation that lower-cases A-Z and turns the given ASCII separators into spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


class Words:
    """The words of some texts in one flat sequence.

    Text ``i`` holds the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: list[bytes], rule: bytes) -> None:
        folded = b" ".join([b"", *texts, b""]).translate(rule)
        inside = np.frombuffer(folded, np.uint8) != ord(" ")
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self._starts = edges[::2]
        self._stops = edges[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)
        letters = folded.translate(None, b" ")
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self._stops - self._starts)),
            pa.py_buffer(letters),
        ]
        self.values = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), buffers
        )
        self._sums, self._shifts = self._polynomial()

    def __len__(self) -> int:
        return len(self.values)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def byte_ranges(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of one text starts and stops in that text's bytes."""
        own = slice(self.offsets[text], self.offsets[text + 1])
        return (
            self._starts[own] - self._text_starts[text],
            self._stops[own] - self._text_starts[text],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words and widths of all windows, and their number per text. A shorter text is one window."""
        per_text = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return (
            concat_ranges(self.offsets[:-1], per_text),
            np.repeat(np.minimum(self.counts, width), per_text),
            per_text,
        )

    def hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """A 64-bit hash of each window, which depends only on its words and their order."""
        return scramble(
            (self._sums[starts + widths] - self._sums[starts]) * self._shifts[starts]
        )

    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            hashes[encoded.indices.to_numpy()]
            * np.full(len(self), _BASE, np.uint64).cumprod(),
            out=sums[1:],
        )
        return sums, np.full(len(self), _BASE_INVERSE, np.uint64).cumprod()
