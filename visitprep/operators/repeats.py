"""Bitmap filters that find the few duplicate or matching rows of a large table without shuffling the rest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from visitprep.functions.sql import quote_identifiers
from visitprep.operators.entities import merge_equal_rows
from visitprep.operators.joins import hash_keys
from visitprep.operators.packing import pack_texts, unpack_texts
from visitprep.runtime.scratch import checkpoint

# Number of 64-bit words in the hash bitmap, which bounds its broadcast size.
BITMAP_WORDS = 1 << 20


def split_duplicate_candidates(
    df: DataFrame, content_hash: Column, reference_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash definitely occurs at most once in ``reference_df``, and duplicate candidates.

    Only hashes are shuffled. False positives increase as the bitmap fills, but there are no false negatives.
    """
    duplicate_hashes_df = (
        reference_df.groupBy(content_hash.alias("_hashed")).count().filter("count > 1")
    )
    return _split_by_bitmap(df, content_hash, duplicate_hashes_df)


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``lookup_df`` to the keys in ``df`` without shuffling either table. May include false positives."""
    key_hash = hash_keys(df, keys)
    return _split_by_bitmap(lookup_df, key_hash, df.select(key_hash.alias("_hashed")))[
        1
    ]


def _split_by_bitmap(
    df: DataFrame, content_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash is definitely absent from ``hashes_df["_hashed"]``, and possible matches."""
    word_index = expr(f"pmod(shiftright(_hashed, 6), {BITMAP_WORDS}) AS _word")
    bit_mask = "shiftleft(1L, int(_hashed & 63))"
    bitmap_df = checkpoint(
        hashes_df.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS _bits"))
    )
    joined_df = (
        df.withColumn("_hashed", content_hash)
        .select("*", word_index)
        .join(broadcast(bitmap_df), "_word", "left")
    )
    is_candidate = expr(f"coalesce(_bits & {bit_mask}, 0) <> 0")
    return tuple(
        joined_df.filter(condition).selectExpr(*quote_identifiers(df.columns))
        for condition in (~is_candidate, is_candidate)
    )


def drop_sparse_duplicates(df: DataFrame, order: str) -> DataFrame:
    """Deduplicate a materialized DataFrame on all columns except ``order``, keeping the first row by ``order``.

    Candidates are compared by value, so hash collisions do not drop rows.
    """
    content_hash = xxhash64(
        *quote_identifiers(name for name in df.columns if name != order)
    )
    unique_df, candidates_df = split_duplicate_candidates(df, content_hash, df)
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name != order
    ]
    deduplicated_df = merge_equal_rows(
        pack_texts(candidates_df, string_cols), order
    ).drop("n_rows")
    return unique_df.unionByName(unpack_texts(deduplicated_df, string_cols))
