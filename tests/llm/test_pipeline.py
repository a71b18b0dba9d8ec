import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import text_of, to_sorted_tuples
from visitprep.runtime.local import create_small_dataframe
from visitprep.runtime.scratch import stage

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = text_of(1, 60)
ITEM = text_of(2, 30)
ORIGINAL = text_of(3, 200)


def make_toxic_text(seed: int) -> str:
    # The insult is made up.
    return f"{text_of(seed, 30)} zorblax {text_of(-seed - 5000, 30)} zorblax"


TEXTS = {
    1: f"{ORIGINAL}\n{FOOTER}",
    2: f"{text_of(4, 80)}\n{FOOTER}",
    3: f"{ORIGINAL} edited\n{FOOTER} edited",
    4: f"{text_of(5, 80)} {ITEM}",
    5: f"{text_of(6, 900)} {ITEM}",
    6: make_toxic_text(7),
    7: None,
    8: "",
    9: f"{ORIGINAL}\n\n{FOOTER}",
    **{n: text_of(n, 62) if n % 4 else make_toxic_text(n) for n in range(100, 220)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in TEXTS.items()
    ]
    corpus.with_conflicting_columns(
        create_small_dataframe(spark, [*rows, rows[1]], DOCUMENT_SCHEMA)
    ).write.parquet(f"{path}/documents.parquet")
    labels_df = create_small_dataframe(
        spark,
        [(n, int(n % 4 == 0)) for n in range(100, 220)],
        "doc_id bigint, toxic int",
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    corpus.write_texts(path, "benchmark", "item_id", [(1, ITEM)])
    return str(path)


def test_each_stage_applies_only_its_expected_changes(spark, folder):
    docs, expected = spark.read.parquet(f"{folder}/documents.parquet"), dict(TEXTS)
    changes_by_stage = {
        "toxicity": ([6, *range(100, 220, 4)], {}),
        "line_dedup": ([9], {2: text_of(4, 80)}),
        "near_duplicates": ([3], {}),
        "decontamination": ([4], {}),
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *changes_by_stage,
        "sentencepiece",
    ]
    for name, transform in corpus_pipeline.STAGES[:-1]:
        dropped_ids, updated_texts = changes_by_stage[name]
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        output_df = stage(transform(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        assert to_sorted_tuples(output_df.select("doc_id", "text")) == to_sorted_tuples(
            [*expected.items(), (2, expected[2])]
        )
        docs = output_df
    assert docs.filter("n_chars <> length(text)").isEmpty()

    encoded_df = stage(corpus_pipeline.tokenize(spark, docs, folder))
    assert to_sorted_tuples(
        encoded_df.select("doc_id", "round_trip")
    ) == to_sorted_tuples((doc_id, True) for doc_id in [*expected, 2])
    corpus.assert_conflicting_columns_preserved(encoded_df)


def test_run_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.columns[-3:] == [
        "ids",
        "round_trip",
        "n_tokens",
    ]
