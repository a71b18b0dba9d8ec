"""License detection by hashing canonicalized text.

Canonicalization normalizes case and spelling variants and removes whitespace, punctuation, list numbers and copyright
lines. The result is hashed and joined to the digests of known licenses. A license must appear in full, either as the
entire document or as consecutive complete lines. Any changed, added or missing word prevents a match, so a mention in
the middle of a sentence is never mistaken for a license grant.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)

from visitprep.functions.sql import as_column
from visitprep.llm.arrays import text_udf, encode_utf8
from visitprep.llm.frames import broadcast_if_small
from visitprep.llm.license_texts import USAGE_CATEGORIES, known_licenses
from visitprep.runtime.local import create_small_dataframe
from visitprep.runtime.scratch import measure

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_PREFIX_BYTES = 4
# Matches any leading comment markers followed by either a copyright statement (optionally with "all rights reserved"
# on the next line) or a list number.
_LINE_PREFIX = re.compile(
    r"\n[^\w\n©]*?(?:"
    r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[])|\(c\) *\d{4}|©)[^\n]*(?:(\n)[^\w\n]*all rights reserved)?"
    r"|(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)](?=[ \t]+\w))"
)
_OTHER_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f\ufeff]")
_ASCII_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum() and chr(code) != "\n"
)
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        [
            ("digest", pa.binary()),
            ("first_line", pa.int32()),
            ("last_line", pa.int32()),
            ("whole", pa.bool_()),
        ]
    )
)


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    known: Iterable[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Return one row per document id with the licenses detected anywhere in its text.

    - ``licenses``: the sorted license ids.
    - ``usage``: the most restrictive of their ``USAGE_CATEGORIES``, or ``unknown`` if no license matches.
    - ``matches``: each matched ``license`` with its 1-based ``first_line`` and ``last_line``, and a ``whole`` flag
      that is true if it spans the entire text.

    Null and empty texts have no license. Rows that share an id, including null, are aggregated together. Other columns
    are ignored, and empty input returns no rows.

    :param known: (id, usage category, text) tuples to match instead of ``known_licenses()``. A text shared by several
        licenses matches all of them.
    """
    catalog = set()
    lengths_by_prefix = defaultdict(set)
    for license_id, usage, license_text in known_licenses() if known is None else known:
        canonical = b"".join(canonicalize_lines(license_text))
        if len(canonical) < _PREFIX_BYTES:
            raise ValueError(f"a text of {license_id} is too short to identify it")
        catalog.add(
            (
                hashlib.sha256(canonical).digest(),
                license_id,
                USAGE_CATEGORIES.index(usage),
            )
        )
        lengths_by_prefix[canonical[:_PREFIX_BYTES]].add(len(canonical))
    digests = measure(
        create_small_dataframe(
            docs.sparkSession, catalog, "digest binary, license string, strictness int"
        )
    )

    def extract_candidate_passages(texts: pa.Array) -> pa.Array:
        lines_by_doc = (
            canonicalize_lines(text.decode(errors="replace"))
            for text in encode_utf8(texts)
        )
        return pa.array(
            [
                list(_find_candidate_passages(lines, lengths_by_prefix))
                for lines in lines_by_doc
            ],
            _PASSAGES_TYPE,
        )

    passages = inline_outer(
        text_udf(extract_candidate_passages, _PASSAGES_TYPE)(as_column(text))
    )
    candidates = docs.select(as_column(doc_id).alias("doc_id"), passages)
    joined = candidates.join(broadcast_if_small(digests), "digest", "left")
    match = when(
        col("license").isNotNull(),
        struct("first_line", "last_line", "license", "whole"),
    )
    return joined.groupBy("doc_id").agg(
        sort_array(collect_set("license")).alias("licenses"),
        coalesce(
            get(lit(list(USAGE_CATEGORIES)), F.max("strictness")), lit("unknown")
        ).alias("usage"),
        sort_array(collect_set(match)).alias("matches"),
    )


def canonicalize_lines(text: str) -> list[bytes]:
    """Return the canonical form of each line. Lines that are ignored for matching become empty."""
    text = _LINE_PREFIX.sub(r"\n\1", "\n" + text.lower())
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, canonical)
    if not text.isascii():
        text = _OTHER_PUNCTUATION.sub("", text)
    return text.encode().translate(None, _ASCII_PUNCTUATION).split(b"\n")[1:]


def _find_candidate_passages(
    lines: list[bytes], lengths_by_prefix: dict[bytes, set[int]]
) -> Iterator[tuple[bytes, int, int, bool]]:
    """Yield line ranges with the prefix and length of a known license text. No other range can match its digest."""
    full_text = b"".join(lines)
    line_by_end_offset = {
        end: line_number
        for line_number, end in enumerate(accumulate(map(len, lines)), 1)
        if lines[line_number - 1]
    }
    for start, first_line in zip([0, *line_by_end_offset], line_by_end_offset.values()):
        for length in lengths_by_prefix.get(
            full_text[start : start + _PREFIX_BYTES], ()
        ):
            if last_line := line_by_end_offset.get(start + length):
                yield hashlib.sha256(
                    full_text[start : start + length]
                ).digest(), first_line, last_line, length == len(full_text)
