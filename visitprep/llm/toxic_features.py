"""Dense feature extraction for the toxicity model, and stem extraction for learning its lexicon."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A stem is a word prefix; a trailing space marks the end of the word.
STEM_LENGTHS = range(4, 9)

# Minimum count and minimum fraction of a text's words for a stem to reach each level. Insults signal toxicity on any
# occurrence (level 0); words that also have harmless uses do so only when they are frequent.
FREQUENCY_LEVELS = ((1, 0.0), (2, 0.005), (2, 0.01))

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "yourselves", "youre", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch", "euer"),
    *("tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos"),
    *("tú", "ti", "tus", "usted", "ustedes", "vosotros"),
)

FEATURES = (
    "lexicon_evidence",
    "lexicon_density",
    "lexicon_count",
    "lexicon_variety",
    "insult_density",
    "top_stem_density",
    "densest_stretch",
    "second_person_rate",
    "second_person_proximity",
    "addressed_density",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_lexicon_density",
)

_WINDOW_WORDS = 100
_SECOND_PERSON_WINDOW_WORDS = 4
_EDGE_PUNCTUATION = string.punctuation + "«»‘’“”„…–—¡¿"
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._#%]+\pL|^[013457]\pL{3}"


class LexiconTerm(NamedTuple):
    """A lexicon entry: a stem, the minimum ``FREQUENCY_LEVELS`` index at which it signals toxicity, and its weight."""

    stem: str
    level: int = 0
    weight: float = 1.0


class TokenBatch:
    """Whitespace-separated tokens for a batch of texts. Properties are computed once per distinct token."""

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_nonempty).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary.cast(pa.string())
        self.rows = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))

        self.bare = pc.utf8_trim(self.distinct, _EDGE_PUNCTUATION)
        lowercased = pc.utf8_lower(self.bare)
        is_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
        non_alpha_words = lowercased.filter(is_non_alpha).to_pylist()
        deobfuscated = [
            re.sub(r"[\W\d_]", "", word.translate(_LEETSPEAK_TABLE))
            for word in non_alpha_words
        ]
        self.words = pc.replace_with_mask(
            lowercased, is_non_alpha, pa.array(deobfuscated, pa.string())
        )
        self.ended = pc.binary_join_element_wise(self.words, "", " ")

    def each(self, values: pa.Array) -> np.ndarray:
        """Expand one value per distinct token to one value per token occurrence."""
        return values.to_numpy(zero_copy_only=False)[self.codes]


def compute_frequency_levels(
    occurrences: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return the highest ``FREQUENCY_LEVELS`` index reached for each occurrence count and text length, or -1."""
    return (
        sum(
            (occurrences >= min_count) & (occurrences >= min_fraction * n_words)
            for min_count, min_fraction in FREQUENCY_LEVELS
        )
        - 1
    )


def compute_stem_levels(texts: pa.Array) -> pa.Table:
    """Return a table of ``row``, ``stem`` and frequency ``level`` for every stem in each text."""
    tokens, tables = TokenBatch(texts), []
    lengths = pc.utf8_length(tokens.ended).to_numpy()[tokens.codes]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens.ended, 0, length).dictionary_encode()
        pairs = (tokens.rows << 32) | stems.indices.to_numpy()[tokens.codes]
        pairs, occurrences = np.unique(pairs[lengths >= length], return_counts=True)
        rows = pairs >> 32
        pair_stems = stems.dictionary.take(pairs & 0xFFFFFFFF)
        tables.append(
            pa.table(
                {
                    "row": rows,
                    "stem": pair_stems,
                    "level": compute_frequency_levels(occurrences, tokens.counts[rows]),
                }
            )
        )
    return pa.concat_tables(tables)


def build_feature_matrix(texts: pa.Array, lexicon: list[LexiconTerm]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Null or blank texts get all zeros."""
    tokens = TokenBatch(texts)
    n_texts = len(texts)
    n_words = np.maximum(tokens.counts, 1)

    def sum_by_row(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, minlength=n_texts)

    def max_by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(n_texts)
        np.maximum.at(maxima, rows, values)
        return maxima

    def rate_by_row(mask: np.ndarray) -> np.ndarray:
        return sum_by_row(tokens.rows[mask]) / n_words

    term_indices = _lookup_term_indices(tokens.ended, lexicon)[tokens.codes]
    hits = np.flatnonzero(term_indices >= 0)
    hit_rows = tokens.rows[hits]
    levels = np.array([term.level for term in lexicon])
    pairs, occurrences = np.unique(
        (hit_rows << 32) | term_indices[hits], return_counts=True
    )
    pair_rows = pairs >> 32
    pair_terms = pairs & 0xFFFFFFFF
    meets_level = (
        compute_frequency_levels(occurrences, n_words[pair_rows]) >= levels[pair_terms]
    )

    # Add a large per-row offset to token positions so that windows and distances never reach into another text.
    positions = hits + (hit_rows << 32)
    hits_in_window = np.searchsorted(positions, positions + _WINDOW_WORDS) - np.arange(
        len(hits)
    )
    is_second_person = tokens.each(pc.is_in(tokens.words, pa.array(SECOND_PERSON)))
    pronoun_positions = np.concatenate(
        [
            [-np.inf],
            np.flatnonzero(is_second_person) + (tokens.rows[is_second_person] << 32),
            [np.inf],
        ]
    )
    next_pronoun = np.searchsorted(pronoun_positions, positions)
    distances = np.minimum(
        pronoun_positions[next_pronoun] - positions,
        positions - pronoun_positions[next_pronoun - 1],
    )
    is_obfuscated = tokens.each(
        pc.match_substring_regex(tokens.bare, _OBFUSCATION_PATTERN)
    )
    is_all_caps = tokens.each(pc.utf8_is_upper(tokens.bare)) & (
        tokens.each(pc.utf8_length(tokens.bare)) > 1
    )

    columns = {
        "lexicon_evidence": sum_by_row(
            pair_rows,
            meets_level * np.array([term.weight for term in lexicon])[pair_terms],
        ),
        "lexicon_density": sum_by_row(hit_rows) / n_words,
        "lexicon_count": sum_by_row(hit_rows),
        "lexicon_variety": sum_by_row(pair_rows),
        "insult_density": sum_by_row(pair_rows, occurrences * (levels[pair_terms] == 0))
        / n_words,
        "top_stem_density": max_by_row(pair_rows, occurrences) / n_words,
        "densest_stretch": max_by_row(hit_rows, hits_in_window),
        "second_person_rate": rate_by_row(is_second_person),
        "second_person_proximity": max_by_row(
            hit_rows, (distances <= _WINDOW_WORDS) / np.maximum(distances, 1)
        ),
        "addressed_density": sum_by_row(
            hit_rows, distances <= _SECOND_PERSON_WINDOW_WORDS
        )
        / n_words,
        "capitals_rate": rate_by_row(is_all_caps),
        "punctuation_rate": rate_by_row(
            tokens.each(pc.not_equal(tokens.distinct, tokens.bare))
        ),
        "exclamation_rate": sum_by_row(
            tokens.rows, tokens.each(pc.count_substring(tokens.distinct, "!"))
        )
        / n_words,
        "obfuscation_rate": rate_by_row(is_obfuscated),
        "obfuscated_lexicon_density": sum_by_row(hit_rows, is_obfuscated[hits])
        / n_words,
    }
    return np.column_stack([columns[name] for name in FEATURES]).astype(np.float64)


def _lookup_term_indices(words: pa.Array, lexicon: list[LexiconTerm]) -> np.ndarray:
    """Return the lexicon index of the first stem that is a prefix of each word, or -1 if none matches."""
    term_indices = np.full(len(words), -1)
    if lexicon:
        pattern = (
            "^(?:" + "|".join(f"({re.escape(term.stem)})" for term in lexicon) + ")"
        )
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
        )
        regex = re.compile(pattern)
        term_indices[matched_indices] = [
            regex.match(word).lastindex - 1
            for word in words.take(matched_indices).to_pylist()
        ]
    return term_indices
