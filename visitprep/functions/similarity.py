"""String similarity, scored from 0 to 100 as ``200 * LCS / (len(a) + len(b))``.

LCS is the length of the longest common subsequence, in code points. A substitution therefore costs
as much as a deletion plus an insertion, which is why Spark's ``levenshtein`` cannot be used instead.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from visitprep.functions.batches import map_distinct_texts
from visitprep.functions.sql import as_column
from visitprep.functions.text import WHITE_SPACE


class LcsPattern:
    """A string with precomputed character bitmasks for bit-parallel LCS (Crochemore et al., 2001)."""

    def __init__(self, text: str):
        self.text = text
        self.places: dict[str, int] = {}
        for pos, char in enumerate(text):
            self.places[char] = self.places.get(char, 0) | 1 << pos

    def resembles(self, other: str, threshold: int) -> bool:
        length = len(self.text)
        scaled_threshold = threshold * (length + len(other))
        if 200 * min(length, len(other)) < scaled_threshold:
            return False
        get_char_mask = self.places.get
        unmatched = full_mask = (1 << length) - 1
        for char in other:
            matches = unmatched & get_char_mask(char, 0)
            unmatched = (unmatched + matches) | (unmatched - matches)
        return 200 * (length - (unmatched & full_mask).bit_count()) >= scaled_threshold


def is_similar(left: Column | str, right: Column | str, threshold: int) -> Column:
    """Return whether two non-null strings have a similarity score of at least ``threshold``."""

    def verify_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        patterns = {text: LcsPattern(text) for text in left_texts.unique().to_pylist()}
        pairs = zip(left_texts.to_pylist(), right_texts.to_pylist())
        return pa.array(
            [patterns[a].resembles(b, threshold) for a, b in pairs], pa.bool_()
        )

    # Marked nondeterministic so that Spark evaluates it after cheaper filters and pair deduplication.
    return arrow_udf(verify_similarity, "boolean").asNondeterministic()(
        as_column(left), as_column(right)
    )


def canonicalize_words(
    text: Column | str,
    terms: Sequence[str],
    threshold: int = 85,
    per_label: bool = False,
) -> Column:
    """Lowercase the text and replace each word with its first fuzzy match in ``terms``, if any.

    This suits a short list of terms and needs no shuffle; for a dictionary table see
    :func:`visitprep.operators.spelling.repair_with_dictionary`.

    :param per_label: also treat commas as delimiters. By default a comma is part of its word and is replaced with it.
    """
    patterns = [LcsPattern(term) for term in terms]

    def correct_word(word: str) -> str:
        return next(
            (
                pattern.text
                for pattern in patterns
                if pattern.resembles(word, threshold)
            ),
            word,
        )

    def correct_words(raw_text: str) -> str:
        return " ".join(
            map(correct_word, re.findall(f"[^{WHITE_SPACE}]+", raw_text.lower()))
        )

    def correct_labels(raw_text: str) -> str:
        return ",".join(map(correct_words, raw_text.split(",")))

    return map_distinct_texts(
        as_column(text), correct_labels if per_label else correct_words
    )
