"""Text cleaning and normalisation functions."""

import re
import sys
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    trim,
    try_element_at,
    when,
)

from visitprep.functions.batches import map_distinct_texts
from visitprep.functions.sql import as_column

# Characters with the Unicode White_Space property. Includes no-break spaces but not zero-width
# spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex for the same characters. Matching by property is twice as fast as listing them.
SPACE_PATTERN = r"\p{IsWhite_Space}"

_WORD_PATTERN = r"\w+"

# Matches anything outside the Latin and general punctuation blocks, which are stable across current Unicode versions.
_PYTHON_FALLBACK_PATTERN = r"[^\x00-\u036f\u2000-\u2064]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def lower_case(text: Column | str) -> Column:
    """Lowercase using full Unicode rules. Spark's ``lower`` alone treats I and İ differently in a Turkish locale."""
    locale_safe = replace(as_column(text), lit("I"), lit("i"))
    return lower(replace(locale_safe, lit("İ"), lit("İ".lower())))


def collapse_spaces(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(as_column(text), f"{SPACE_PATTERN}+", " "))


def normalize_text(text: Column | str) -> Column:
    """Apply NFKD, remove accents, lowercase and strip: ``" GRİPİN"`` becomes ``"gripin"``.

    Letters without a decomposition, such as dotless ı, are preserved. Spark has no Unicode normalisation, so this
    runs in Python.
    """
    return map_distinct_texts(as_column(text), _normalize_string)


def _normalize_string(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
        for mark in filter(unicodedata.combining, set(text)):
            text = text.replace(mark, "")
    return text.lower().strip(WHITE_SPACE)


def clean_text(text: Column | str) -> Column:
    """Return the lowercased words (letters, numbers, underscores) joined by single spaces. Null becomes ``""``."""
    text = as_column(text)
    separators, unassigned = _character_classes()
    # Java's built-in character classes are much faster, but may use a different Unicode version than Python.
    fast_path = regexp_replace(lower_case(text), r"[^\p{L}\p{N}_]+", " ")
    fallback = regexp_replace(
        lower_case(regexp_replace(text, unassigned, " ")), separators, " "
    )
    return coalesce(
        trim(when(text.rlike(_PYTHON_FALLBACK_PATTERN), fallback).otherwise(fast_path)),
        lit(""),
    )


def extract_words(text: str) -> list[str]:
    """Tokenise text the same way as :func:`clean_text`, for code that already runs in a Python worker."""
    return re.findall(_WORD_PATTERN, text.lower())


@cache
def _character_classes() -> tuple[str, str]:
    """Build Java regexes for runs of non-word characters and of unassigned code points, per Python's Unicode data."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    mask = "".join(
        [
            "?" if category == "Cn" else "."
            for category in map(unicodedata.category, characters)
        ]
    )

    def format_ranges(matches: Iterable[re.Match]) -> str:
        return "".join(
            rf"\x{{{match.start():x}}}-\x{{{match.end() - 1:x}}}" for match in matches
        )

    return (
        f"[^{format_ranges(re.finditer(_WORD_PATTERN, characters))}]+",
        f"[{format_ranges(re.finditer('[?]+', mask))}]+",
    )


def replace_cells(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``. Replacements are not chained."""
    text = as_column(text)
    if not replacements:
        return text
    lookup = map_from_arrays(lit(list(replacements)), lit(list(replacements.values())))
    return coalesce(try_element_at(lookup, text), text)


def fill_null(value: Column | str, fallback: str) -> Column:
    """Replace nulls with the literal ``fallback``."""
    return coalesce(as_column(value), lit(fallback))
