import numpy as np
import pyarrow as pa

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    text_of,
    to_sorted_tuples,
)
from visitprep.llm import arrays, decontamination, queries
from visitprep.llm.decontamination import Decontaminator
from visitprep.runtime.local import create_small_dataframe

ITEM = generate_words(1, 20)
WINDOW = " ".join(ITEM[:13])
ITEMS = [
    (9, " ".join(ITEM)),
    (10, WINDOW),
    (10, WINDOW),
    (2, "Short, ÍTEM!"),
    (None, "no name"),
    (3, None),
    (4, "?!"),
]
DOCS = [
    (1, f"{text_of(2, 247)} {WINDOW}"),
    (2, f"{text_of(2, 248)} {WINDOW}"),
    (3, " ".join(ITEM[:12])),
    (4, " ".join(ITEM[12:])),
    (5, "é🙂 " + "_\n-".join(ITEM[2:]).upper() + "; then a short Ítem."),
    (6, "short ítem, NO NAME"),
    (7, f"{text_of(3, 200_000)} {WINDOW}"),
    *enumerate(corpus.EDGE_CASE_TEXTS, 100),
]


def create_decontaminator(spark, items=ITEMS, **options) -> Decontaminator:
    return Decontaminator(
        create_small_dataframe(spark, items, "item_id bigint, text string"), **options
    )


def test_sample_tables_match_sql(spark, small_dir):
    assert to_sorted_tuples(
        queries.benchmark_overlap(spark, small_dir)
    ) == corpus.run_duckdb_query(queries.BENCHMARK_OVERLAP_SQL, small_dir)


def test_edge_case_rows_match_sql(spark, tmp_path):
    corpus.write_texts(
        tmp_path, "documents", "doc_id", [row for row in DOCS if row[0] != 7]
    )
    corpus.write_texts(tmp_path, "benchmark", "item_id", ITEMS)
    assert to_sorted_tuples(
        queries.benchmark_overlap(spark, str(tmp_path))
    ) == corpus.run_duckdb_query(queries.BENCHMARK_OVERLAP_SQL, tmp_path)


def test_scan_reports_overlap_and_applies_threshold(spark):
    overlap_df = (
        create_decontaminator(spark)
        .scan(create_documents_df(spark, DOCS))
        .filter("doc_id < 102")
        .drop("text", "spans")
    )
    assert sorted(map(tuple, overlap_df.collect())) == [
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
        (3, 12, 0, [], False),
        (4, 8, 0, [], False),
        (5, 23, 20, ["2", "9"], True),
        (6, 4, 2, [], True),
        (7, 200_013, 13, ["10", "9"], False),
        (100, 0, 0, [], False),
        (101, 0, 0, [], False),
    ]


def test_benchmark_over_broadcast_limit_gives_same_result(spark, strained_spark):
    expected_df = create_decontaminator(spark).scan(create_documents_df(spark, DOCS))
    assert to_sorted_tuples(
        create_decontaminator(strained_spark, portion_bytes=100).scan(
            create_documents_df(strained_spark, DOCS)
        )
    ) == to_sorted_tuples(expected_df)


def test_removes_contaminated_spans_or_documents(spark):
    rows = [DOCS[4], DOCS[4], (None, "clean"), (8, None)]
    cleaned_row = (5, "é🙂 ; then a .")
    assert to_sorted_tuples(
        create_decontaminator(spark).remove_spans(create_documents_df(spark, rows))
    ) == to_sorted_tuples([cleaned_row, cleaned_row, *rows[2:]])
    assert to_sorted_tuples(
        create_decontaminator(spark).drop_documents(create_documents_df(spark, rows))
    ) == to_sorted_tuples(rows[2:])


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(arrays, "scramble", np.zeros_like)
    index = decontamination._build_window_index(
        pa.table({"item_id": ["a", "b", "c"], "text": ["p q", "r s", "p q"]}), 13
    )
    overlaps = decontamination._compute_overlap(
        index, [b"q p", b"q x r s", b"p q"], [None] * 3
    ).to_pylist()
    assert [(row["n_hit"], row["item_ids"]) for row in overlaps] == [
        (0, []),
        (2, ["b"]),
        (2, ["a", "c"]),
    ]


def test_handles_empty_tables_and_conflicting_columns(spark):
    assert (
        create_decontaminator(spark).scan(create_documents_df(spark, [])).collect()
        == []
    )
    assert (
        create_decontaminator(spark, [])
        .drop_documents(create_documents_df(spark, DOCS[:6]))
        .count()
        == 6
    )
    conflicting_df = corpus.with_conflicting_columns(
        create_documents_df(spark, DOCS[:6])
    )
    corpus.assert_conflicting_columns_preserved(
        create_decontaminator(spark).scan(conflicting_df), replaced=["n_hit"]
    )
    corpus.assert_conflicting_columns_preserved(
        create_decontaminator(spark).drop_documents(conflicting_df)
    )
