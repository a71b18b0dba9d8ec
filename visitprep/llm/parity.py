"""Parity sketches of shingle sets: the NumPy routines that run inside Jaccard join tasks.

XOR-ing hashed shingles into a sketch cancels out the shingles that two sets share, so the number of positions where
two sketches differ is a lower bound on the size of the sets' symmetric difference. Two forms are used:

- *Segments* are 64-bit values holding the XOR of the hashes assigned to them. Sets that differ in at most ``k``
  shingles match on at least one of any ``k + 1`` segments, so segments can serve as equi-join keys.
- A *bit sketch* has one bit per position, and its Hamming distance cheaply filters out most false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from visitprep.llm.arrays import (
    Words,
    lengths_to_offsets,
    run_start_mask,
    scramble,
    make_translation_table,
)

_TRANSLATION_TABLE = make_translation_table(b"\t\n\v\f\r")
_EXTRA_SEGMENTS = 64
_SKETCH_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], shingle_size: int) -> "ShingleSets":
        words = Words(texts, _TRANSLATION_TABLE)
        starts, widths, shingle_counts = words.windows(shingle_size)
        hashes = words.hashes(starts, widths)
        offsets = lengths_to_offsets(shingle_counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][shingle_counts > 0]] = True
        return cls(
            hashes[distinct_mask], np.diff(lengths_to_offsets(distinct_mask)[offsets])
        )

    def split(self) -> list[np.ndarray]:
        return np.split(self.hashes, lengths_to_offsets(self.sizes)[1:-1])

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set, made of two 64-bit sums."""
        prefix_sums = np.zeros((2, len(self.hashes) + 1), np.uint64)
        np.cumsum([self.hashes, scramble(self.hashes)], axis=1, out=prefix_sums[:, 1:])
        return np.diff(prefix_sums[:, lengths_to_offsets(self.sizes)]).astype(np.int64)


def segment_keys(
    sets: ShingleSets, threshold_pct: int, band_parity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each set's join keys for the even (``band_parity`` 0) or odd size bands.

    Returns the set index of each key, the keys, and the number of redundant keys per set.

    Band ``b`` covers set sizes with bit length ``b``. A pair is joined in the band of its smaller set, so each set is
    assigned to its own band and to that of its smallest possible match: at most one even and one odd band. The lowest
    bit of a key is its band parity.

    If all sets order their keys the same way and drop the last ``n_redundant``, similar sets still share a key.
    Empty segments sort last, and one sentinel key per band represents all of them in the rare sets that need it.
    """
    size_band = np.frexp(sets.sizes)[1]
    min_band = np.frexp(-(-sets.sizes * threshold_pct // 100))[1]
    band = np.where(size_band % 2 == band_parity, size_band, min_band).astype(np.int64)
    in_band = (band % 2 == band_parity) & (sets.sizes > 0)
    max_size = (1 << band) - 1
    n_required = (
        np.minimum(sets.sizes, max_size) * (100 - threshold_pct) // threshold_pct + 1
    )
    n_segments = (
        max_size * (100 - threshold_pct) // (2 * threshold_pct - 100) + _EXTRA_SEGMENTS
    ).astype(np.uint64)

    hashes = sets.hashes[np.repeat(in_band, sets.sizes)]
    set_indices = np.repeat(np.flatnonzero(in_band), sets.sizes[in_band])
    segments = ((hashes >> 32) * n_segments[set_indices]) >> 32
    segment_starts = np.flatnonzero(
        run_start_mask(segments) | run_start_mask(set_indices)
    )
    set_indices = set_indices[segment_starts]
    values = np.bitwise_xor.reduceat(hashes, segment_starts)

    n_redundant = np.bincount(set_indices, minlength=len(band)) - n_required
    sentinel_sets = np.flatnonzero(in_band & (n_redundant < 0))
    set_indices = np.append(set_indices, sentinel_sets)
    values = np.append(values, np.zeros(len(sentinel_sets), np.uint64))
    keys = (scramble(values + band[set_indices].astype(np.uint64)) << 1) | band_parity
    return set_indices, keys, np.maximum(n_redundant, 0)


def build_parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Build one parity sketch per set as a row of 64-bit words, sized according to the average set size."""
    n_words = 1 + _SKETCH_BITS_PER_SHINGLE * sum(map(len, sets)) // (64 * len(sets))
    sketches = np.zeros((len(sets), n_words), np.uint64)
    for sketch, hashes in zip(sketches, sets):
        np.bitwise_xor.at(
            sketch, (hashes >> 6) % n_words, np.uint64(1) << (hashes & 63)
        )
    return sketches


def find_spanning_edges(
    sets: list[np.ndarray], labels: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int, float]]:
    """Yield verified ``(index, index, similarity)`` edges that form a spanning forest of the similarity graph.

    Sets with the same label are treated as already connected. Pairs within a connected component are not compared.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    sketches = build_parity_sketches(sets)
    labels = labels.copy()
    for current in range(1, len(sets)):
        candidates = np.flatnonzero(labels[:current] != labels[current])
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[current]).sum(
            axis=1, dtype=np.int64
        )
        diff_lower_bound = np.maximum(
            hamming, np.abs(sizes[candidates] - sizes[current])
        )
        may_match = diff_lower_bound * (100 + threshold_pct) <= (
            sizes[candidates] + sizes[current]
        ) * (100 - threshold_pct)
        candidates = candidates[may_match][
            np.argsort(hamming[may_match], kind="stable")
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            intersection_size = len(
                np.intersect1d(sets[current], sets[candidate], assume_unique=True)
            )
            union_size = sizes[current] + sizes[candidate] - intersection_size
            if 100 * intersection_size >= threshold_pct * union_size:
                yield int(candidate), current, intersection_size / union_size
                labels[labels == labels[current]] = labels[candidate]
                candidates = candidates[labels[candidates] != labels[current]]
