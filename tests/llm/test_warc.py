import base64
import gzip
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import EqualTo

from tests.llm import corpus
from tests.llm.corpus import text_of, to_sorted_tuples
from visitprep.llm import queries
from visitprep.llm.page_archive import archive_pages, read_page_records, restore_pages
from visitprep.llm.warc import WarcReader, read_warc, write_warc
from visitprep.llm.warc_records import gzip_member
from visitprep.runtime.local import create_small_dataframe

# Synthetic pages. One body mimics WARC record framing, and one URL attempts header injection.
PAGES = [
    (1, "http://a.example/", "<p>é🙂</p>"),
    (9, "http://b.example/", "<p>é🙂</p>"),
    (-4, "http://c.example/\r\nWARC-Type: metadata", "<p>é🙂</p>"),
    (2, None, None),
    (3, "http://d.example/", ""),
    (5, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\n\n"),
    (6, "http://f.example/", text_of(1, 400_000)),
]


def create_pages_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3, "page_id")


def expected_records(rows) -> list[tuple]:
    bodies = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_body = {body: page_id for page_id, body in sorted(bodies)}
    return to_sorted_tuples(
        (page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        + (
            ("response", None)
            if max_id_by_body[body] == page_id
            else ("revisit", max_id_by_body[body])
        )
        for page_id, body in bodies
    )


def build_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    header_text = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *headers,
            f"Content-Length: {len(block)}",
        ]
    )
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_warc_locally(path, *filters, **options) -> list[dict]:
    reader = WarcReader({"path": str(path), "pushdown": "true", **options})
    assert reader.pushFilters(list(filters)) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_sample_pages_round_trip(spark, small_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    ]
    assert to_sorted_tuples(
        queries.archived_pages(spark, small_dir)
    ) == expected_records(rows)


def test_edge_case_and_duplicate_pages_round_trip(strained_spark, tmp_path):
    spark = strained_spark
    rows = [*PAGES, *PAGES[:2]]
    archive_dir = str(tmp_path / "web archive")
    archive_pages(
        corpus.with_conflicting_columns(create_pages_df(spark, rows)),
        f"file:{archive_dir}",
    )
    records_df = read_page_records(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert to_sorted_tuples(records_df) == expected_records(rows)
    assert to_sorted_tuples(
        restore_pages(spark, archive_dir).drop("url")
    ) == to_sorted_tuples((page_id, html or "") for page_id, _, html in rows)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in (tmp_path / "web archive").iterdir()
    )


def test_handles_small_payloads_null_ids_and_empty_table(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), str(tmp_path / "none"))
    assert read_page_records(spark, str(tmp_path / "none")).collect() == []
    archive_pages(
        create_pages_df(spark, [*PAGES[:5], (None, None, PAGES[0][2])]),
        str(tmp_path / "some"),
        min_revisit_bytes=1,
    )
    records_df = read_page_records(spark, str(tmp_path / "some")).select(
        "page_id", "refers_to"
    )
    assert dict(records_df.collect()) == {
        1: 9,
        -4: 9,
        9: None,
        2: None,
        3: None,
        None: None,
    }


def test_predicate_pushdown_matches_sql_semantics(spark, tmp_path):
    rows = [
        ("response", "http://a.example/x", b"12345"),
        ("request", "http://b.example/", b"1"),
        ("warcinfo", None, None),
    ]
    source_df = create_small_dataframe(
        spark, rows, "record_type string, target_uri string, block binary"
    )
    write_warc(source_df, str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.iterdir())) == 3
    reference_df = source_df.selectExpr(
        "*", "coalesce(length(block), 0) AS content_length"
    )
    archive_df = read_warc(spark, str(tmp_path))
    for condition in (
        "record_type IN ('response', 'warcinfo') AND content_length < 3",
        "target_uri NOT LIKE '%/x'",
        "target_uri IS NULL OR content_length = 5",
        "true",
    ):
        expected = to_sorted_tuples(
            reference_df.filter(condition).select("record_type")
        )
        assert (
            to_sorted_tuples(
                read_warc(spark, str(tmp_path), condition).select("record_type")
            )
            == expected
        )
        assert (
            to_sorted_tuples(archive_df.filter(condition).select("record_type"))
            == expected
        )
    assert (
        archive_df.filter("record_type = 'request'")
        .union(archive_df.filter("content_length = 5"))
        .count()
        == 2
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress, gzip_member])
def test_reads_third_party_archives(tmp_path, pack):
    compressed = gzip.compress(b"hello")
    http_headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    chunked_body = b"3\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    records = [
        build_warc_record("resource", text_of(2, 30_000).encode()),
        build_warc_record(
            "response",
            http_headers + chunked_body,
            "Content-Type: application/http",
            "Note: one",
            "  two",
            "Note: three",
        ),
        build_warc_record("metadata", b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(pack, records)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc").touch()
    (tmp_path / ".part-of-a-lost-task.warc.gz.open").write_bytes(records[1])
    responses = read_warc_locally(tmp_path, EqualTo(("record_type",), "response"))
    assert [
        (row["http_status"], row["payload"], dict(row["headers"])["note"])
        for row in responses
    ] == [(404, b"hello", "one two, three")] * 2
    assert [
        row["payload"] for row in read_warc_locally(tmp_path, payloads="false")
    ] == [None] * 6
    assert (
        len(WarcReader({"path": str(tmp_path), "partition_bytes": "1"}).partitions())
        == 3
    )


def test_skips_decoding_filtered_payloads_and_reports_corruption(spark, tmp_path):
    # Deliberately corrupt the middle of the first record's payload.
    corrupt_record = bytearray(
        gzip_member(build_warc_record("resource", text_of(3, 50_000).encode()))
    )
    corrupt_record[30_000:30_100] = b"\xff" * 100
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + gzip_member(build_warc_record("response", b"fine"))
    )
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), "record_type = 'response'").collect()
    ] == [b"fine"]
    with pytest.raises(PySparkException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()

    (tmp_path / "cut.warc").write_bytes(
        (
            build_warc_record("resource", b"whole")
            + build_warc_record("resource", b"cut off")
        )[:-8]
    )
    rows = read_warc_locally(tmp_path / "cut.warc", strict="false")
    assert [(row["payload"], row["error"]) for row in rows] == [
        (b"whole", None),
        (None, "the file ends inside a record"),
    ]
