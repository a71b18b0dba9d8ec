import random

import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    text_of,
    to_sorted_tuples,
)
from visitprep.llm import queries
from visitprep.llm.toxic_features import FEATURES, LexiconTerm, build_feature_matrix
from visitprep.llm.toxicity import ToxicityModel, fit_toxicity
from visitprep.runtime.local import create_small_dataframe

# Made-up insults.
INSULTS = ("zorblax", "quuxwit", "voxhead")


def abusive(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = generate_words(seed, n_words)
    for index in rng.sample(range(n_words), max(2, n_words // 30)):
        words[index] = f"you {rng.choice(INSULTS)}"
    return " ".join(words)


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [(n, (text_of if n % 5 else abusive)(n, 30 + n)) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    docs = create_documents_df(
        spark, [*rows, *rows[:9], (300, None), (301, "unlabelled"), (None, "no id")]
    )
    return fit_toxicity(
        docs,
        create_labels_df(
            spark, [*labels, *labels[:9], (300, 0), (301, None), (None, 1)]
        ),
        n_trees=5,
    )


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    rows = scores_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "left"
    ).collect()
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        predictions = [
            row.predicted for row in rows if row.held_out and row.toxic == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_classifies_unseen_obfuscated_and_long_texts(spark, model):
    obfuscated = (
        abusive(901, 90)
        .replace("zorblax", "Z0RBL@X")
        .replace("quuxwit", "q.u.u.x.w.i.t")
        .replace("vox", "v0x")
    )
    toxic = [
        abusive(900, 90),
        obfuscated,
        f"{text_of(902, 20_000)} {abusive(903, 200_000)}",
    ]
    clean = [text_of(904, 90), text_of(905, 220_000), *corpus.EDGE_CASE_TEXTS]
    scores = dict(
        model.score(create_documents_df(spark, enumerate(toxic + clean)))
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[n] >= 0.5 for n in range(len(scores))] == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are a z0rblax, friend!!", "zorblaxes", None, "you"])
    matrix = build_feature_matrix(
        texts, [LexiconTerm("zorb", 0, 2.0), LexiconTerm("friend ", 2, 5.0)]
    )
    first_row, second_row = (dict(zip(FEATURES, row)) for row in matrix[:2])
    assert first_row == pytest.approx(
        dict(
            zip(
                FEATURES,
                [2, 0.4, 2, 2, 0.2, 0.2, 2, 0.2, 1 / 3, 0.4, 0.2, 0.4, 0.4, 0.2, 0.2],
            )
        )
    )
    assert (second_row["lexicon_density"], second_row["second_person_proximity"]) == (
        1,
        0,
    )
    assert not matrix[2].any()


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = create_documents_df(spark, [(1, abusive(1000, 50)), (2, text_of(1001, 50))])
    model.save(spark, str(tmp_path / "model"))
    assert to_sorted_tuples(
        ToxicityModel.load(spark, str(tmp_path / "model")).score(docs)
    ) == to_sorted_tuples(model.score(docs))


def test_handles_duplicate_rows_empty_tables_and_conflicting_columns(spark, model):
    conflicting_df = corpus.with_conflicting_columns(
        create_documents_df(
            spark, [(1, "fine"), (1, "fine"), (None, None), (2, abusive(2, 60))]
        )
    )
    assert to_sorted_tuples(model.drop_toxic(conflicting_df).select("doc_id")) == [
        (1,),
        (1,),
        (None,),
    ]
    corpus.assert_conflicting_columns_preserved(model.drop_toxic(conflicting_df))
    corpus.assert_conflicting_columns_preserved(
        model.score(conflicting_df), replaced=["score"]
    )
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert {
        row.score
        for row in fit_toxicity(conflicting_df, create_labels_df(spark, []))
        .score(conflicting_df)
        .collect()
    } == {0}


def test_fits_with_only_two_labelled_rows(spark):
    docs = create_documents_df(spark, [(1, "fine"), (2, None)])
    scores_df = fit_toxicity(
        docs, create_labels_df(spark, [(1, 0), (2, 1)]), n_trees=2
    ).score(docs)
    assert all(0 <= row.score <= 1 for row in scores_df.collect())
