import pytest

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, text_of, to_sorted_tuples
from visitprep.llm import queries
from visitprep.llm.line_dedup import (
    MAX_FILTER_BYTES,
    dedup_lines,
    build_duplicate_bloom_filter,
    find_candidate_duplicates,
)

FOOTER = "Read our newsletter"
DOCS = [
    (5, f"{FOOTER}\nown line of five\n{FOOTER}"),
    (7, f"  read our NEWSLETTER\r\nninechars\nééééééééé\néééééééééé\n\n{FOOTER}\n"),
    (8, "ninechars\nééééééééé\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ"),
    (9, FOOTER),
    (10, "only within one text\nonly within one text"),
    (11, f"\xa0{FOOTER}"),
    *enumerate(corpus.EDGE_CASE_TEXTS, 100),
]


def test_sample_tables_match_sql(any_spark, medium_dir):
    expected = corpus.run_duckdb_query(queries.DEDUPLICATED_LINES_SQL, medium_dir)
    assert (
        to_sorted_tuples(queries.deduplicated_lines(any_spark, medium_dir)) == expected
    )


def test_edge_case_and_long_rows_match_sql(spark, tmp_path):
    long_texts = [
        (200 + step, "\n".join(f"line number {n}" for n in range(0, 120_000, step)))
        for step in (2, 3)
    ]
    corpus.write_texts(tmp_path, "documents", "doc_id", DOCS + long_texts)
    expected = corpus.run_duckdb_query(queries.DEDUPLICATED_LINES_SQL, tmp_path)
    assert (
        to_sorted_tuples(queries.deduplicated_lines(spark, str(tmp_path))) == expected
    )


@pytest.mark.parametrize("filter_bytes", [8, MAX_FILTER_BYTES])
def test_keeps_line_in_first_document_regardless_of_bloom_filter_size(
    spark, filter_bytes
):
    deduped_df = dedup_lines(
        create_documents_df(spark, DOCS), max_filter_bytes=filter_bytes
    ).filter("doc_id < 102")
    assert sorted(map(tuple, deduped_df.collect())) == [
        (*DOCS[0], 3, 0),
        (7, "ninechars\nééééééééé\néééééééééé\n\n", 7, 2),
        (8, "ninechars\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ", 4, 1),
        (9, "", 1, 1),
        (*DOCS[4], 2, 0),
        (*DOCS[5], 1, 0),
        (100, None, 1, 0),
        (101, "", 1, 0),
    ]


def test_bloom_filter_prunes_most_unique_lines_before_shuffle(spark):
    rows = [
        (n, "\n".join([FOOTER, *(text_of(50 * n + line, 8) for line in range(50))]))
        for n in range(200)
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "doc_id", "0L AS version", "text"
    )
    candidates = find_candidate_duplicates(
        docs, build_duplicate_bloom_filter(docs, 10, MAX_FILTER_BYTES), 10
    ).collect()
    assert sum(row.line == 0 for row in candidates) == 200
    assert len(candidates) - 200 < 0.01 * 200 * 50


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (None, FOOTER),
        (1, FOOTER),
        (1, FOOTER),
        (2, f"a\n{FOOTER}"),
        (2, f"a\n{FOOTER}"),
        (2, f"{FOOTER}\nb"),
    ]
    assert to_sorted_tuples(
        dedup_lines(create_documents_df(spark, rows), counts=False)
    ) == to_sorted_tuples([*rows[:3], (2, "a"), (2, "a"), (2, "b")])


def test_handles_empty_table_and_conflicting_columns(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
    corpus.assert_conflicting_columns_preserved(
        dedup_lines(corpus.with_conflicting_columns(create_documents_df(spark, DOCS)))
    )
