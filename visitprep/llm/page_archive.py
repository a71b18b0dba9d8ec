"""Archive a table of web pages as WARC files with deduplicated payloads."""

import base64
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from visitprep.llm.arrays import text_udf, encode_utf8
from visitprep.llm.warc import read_warc, write_warc
from visitprep.operators.joins import lookup_join
from visitprep.runtime.scratch import measure, stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id`` (an integer), ``url`` and ``html`` (the UTF-8 payload).

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the page with the largest id becomes
    a ``response``, and the others become ``revisit`` records that refer to it and contain only the HTTP headers.

    Null html is treated as empty, and a null url as ``about:blank``. Duplicate rows produce duplicate records, and a
    row with a null id is always a response. Pages are never truncated, other columns are ignored, and empty input
    produces an empty directory.

    :param captured_at: the timestamp of the records; defaults to the current time.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.selectExpr(
        "*",
        "unhex(sha1(payload)) AS sha1",
        "crc32(payload) AS crc",
        "length(payload) AS size",
    )
    # The format calls for SHA-1, but its collisions can be forged, so also compare CRC and size.
    dedup_keys = ["sha1", "crc", "size"]
    digests = stage(
        payloads.filter(col("size") >= min_revisit_bytes).select(*dedup_keys, "page_id")
    )
    id_bounds = digests.groupBy(*dedup_keys).agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("first")
    )
    originals = measure(id_bounds.filter("first < original").drop("first"))
    joined_df = lookup_join(
        payloads, originals, dedup_keys, spread_by="page_id", keys_like=digests
    )

    def format_digests(digests: pa.Array) -> pa.Array:
        return pa.array(
            [
                f"sha1:{base64.b32encode(digest).decode()}"
                for digest in encode_utf8(digests)
            ],
            pa.string(),
        )

    is_revisit = col("page_id") < col("original")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    records = joined_df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _format_record_id("page_id").alias("record_id"),
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, _format_record_id("original")).alias("refers_to"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        arrow_udf(format_digests, "string")("sha1").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(format_string(header_template, "size").cast("binary"), body).alias(
            "block"
        ),
    )
    write_warc(records, archive_dir)


def read_page_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per archived page with ``page_id``, ``url``, ``record_type`` and ``refers_to`` (a page id).

    For a response, ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are recomputed from its ``payload``.
    For a revisit, the payload is null and both values are read from the headers.
    """

    def base32_sha1(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                base64.b32encode(hashlib.sha1(body).digest())
                for body in encode_utf8(payloads)
            ],
            pa.string(),
        )

    is_response = col("record_type") == "response"
    content_length = col("http_headers")["content-length"]
    header_digest = substring_index("payload_digest", ":", -1)
    digest = when(is_response, text_udf(base32_sha1, pa.string())("payload")).otherwise(
        header_digest
    )
    records = read_warc(
        spark, archive_dir, where=col("record_type").isin("response", "revisit")
    )
    return records.select(
        _parse_page_id("record_id").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        when(is_response, col("payload")).alias("payload"),
        when(is_response, length("payload"))
        .otherwise(content_length.cast("bigint"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every archived page, resolving revisits to their payloads."""
    records = stage(read_page_records(spark, archive_dir))
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    join_keys = ["refers_to", "payload_digest"]
    payload_lookup = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    originals = measure(
        payload_lookup.join(
            revisits.select(*join_keys).distinct(), join_keys, "left_semi"
        ).dropDuplicates(join_keys)
    )
    resolved = lookup_join(
        revisits.drop("payload"), originals, join_keys, spread_by="page_id"
    )
    return responses.unionByName(resolved).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _format_record_id(page_id_col: str) -> Column:
    return format_string("<urn:page:%d>", page_id_col)


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
