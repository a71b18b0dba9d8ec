import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm import corpus
from tests.llm.corpus import create_documents_df, text_of, to_sorted_tuples
from visitprep.llm import queries
from visitprep.llm.piece_lattice import PieceModel
from visitprep.llm.tokenization import MAX_WORD_BYTES, decode, encode
from visitprep.runtime.local import create_small_dataframe

ALPHABET = "aaeeinnorrsstt   ..,;\r\n(){}=*_-01ßéИиа的梦🙂́"
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    "The quick brown fox; <s> isn't </s> special.\r\n",
    "def f(x):\n        return x ** 2  # internationalization",
    *(f"a{' ' * n}b{'=' * n}{'a' * n}" for n in range(1, 70)),
    *("".join(random.Random(seed).choices(ALPHABET, k=80)) for seed in range(150)),
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.load(model_file)


def assert_equals_sentencepiece(
    spark, model_file: str, texts: list[str | None], **options
) -> None:
    processor = SentencePieceProcessor(model_file=model_file)
    model = PieceModel.load(model_file)
    rows = list(enumerate(texts))
    encoded_df = encode(create_documents_df(spark, rows), model, **options).withColumn(
        "back", decode("ids", model)
    )
    expected = [
        (
            (doc_id, None, None, None)
            if text is None
            else (doc_id, text, ids := processor.encode(text), processor.decode(ids))
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(expected)


def test_sample_token_ids_match_sentencepiece(spark, small_dir, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    expected = [
        (doc["doc_id"], ids := processor.encode(doc["text"]), True, len(ids))
        for doc in docs.to_pylist()
    ]
    assert to_sorted_tuples(queries.piece_ids(spark, small_dir)) == to_sorted_tuples(
        expected
    )


def test_encodes_edge_case_texts_across_many_blocks(strained_spark, model_file):
    assert_equals_sentencepiece(
        strained_spark, model_file, [*TEXTS, "a▁b"], block_bytes=1
    )


def test_encodes_words_shared_across_arrow_batches(spark, model_file):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64")
    assert_equals_sentencepiece(session, model_file, TEXTS)


def test_bpe_merges_match_sentencepiece_across_word_lengths(spark, model_file):
    words = [
        "".join(random.Random(seed).choices("aeinorst", k=1 + seed % 70))
        for seed in range(700)
    ]
    assert_equals_sentencepiece(spark, model_file, words)


def test_supports_unigram_model_without_byte_fallback(spark, model_file, tmp_path):
    # Reuse the vocabulary with synthetic scores that are exact in single precision and often tie.
    proto = sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())
    del proto.pieces[3:259]
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -2 - piece_id * 7919 % 13 / 4
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        proto.trainer_spec.UNIGRAM,
        False,
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    assert_equals_sentencepiece(
        spark, str(tmp_path / "unigram.model"), [*TEXTS, "a 𐀀𐀁𐀂 b𐀃", "𐀀"]
    )


def test_very_long_texts_and_words_round_trip(spark, model):
    rows = [
        (1, text_of(1, 300_000)),
        (2, "ab" * 5 * MAX_WORD_BYTES),
        (3, "x" + "ии" * MAX_WORD_BYTES),
    ]
    assert (
        to_sorted_tuples(
            encode(create_documents_df(spark, rows), model).select(
                "doc_id", decode("ids", model)
            )
        )
        == rows
    )


def test_decodes_special_and_invalid_token_ids(spark, model):
    ids_df = create_small_dataframe(
        spark,
        [(1, [1, 264, 2]), (2, [None, -1, 10**6]), (3, [258]), (4, [])],
        "n int, ids array<int>",
    )
    assert to_sorted_tuples(ids_df.select("n", decode("ids", model))) == [
        (1, "a"),
        (2, "⁇  ⁇  ⁇ "),
        (3, "�"),
        (4, ""),
    ]


def test_handles_duplicate_rows_empty_table_and_conflicting_columns(spark, model):
    assert encode(create_documents_df(spark, []), model).collect() == []
    conflicting_df = corpus.with_conflicting_columns(
        create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")])
    ).selectExpr("*", "0 AS ids")
    encoded_df = encode(conflicting_df, model)
    assert [row.ids for row in encoded_df.collect()] == [[264]] * 3
    corpus.assert_conflicting_columns_preserved(encoded_df)
