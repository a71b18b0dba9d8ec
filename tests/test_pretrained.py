"""Tests for text embedding with an ONNX model."""

import numpy as np
import pytest

from tests.support import samples
from tests.support.frames import table, to_sorted_tuples
from tests.support.tiny_model import write_model
from visitprep.jobs.embedding import embed_texts, load_encoder
from visitprep.operators.transformer import TransformerEncoder

VECTORS = {
    "[PAD]": [99, 99, 99],
    "[UNK]": [0, 0, 0],
    "[CLS]": [0, 0, 1],
    "[SEP]": [0, 0, 1],
    "bel": [1, 0, 0],
    "diz": [0, 1, 0],
}


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    return write_model(tmp_path_factory.mktemp("models") / "tiny", VECTORS)


def test_long_texts_are_not_truncated_and_padding_is_ignored(any_spark, model_folder):
    df = table(
        any_spark,
        "line int, text string",
        enumerate(["Bel!", "bel " * 7 + "diz", None]),
    )
    embedded_df = TransformerEncoder(
        model_folder, dimensions=3, max_tokens=5
    ).transform(df)
    vectors = [vector for *_, vector in to_sorted_tuples(embedded_df)]
    np.testing.assert_allclose(
        vectors, [[1 / 3, 0, 2 / 3], [7 / 14, 1 / 14, 6 / 14], [0, 0, 1]]
    )


def test_embedding_job_writes_one_vector_per_text_column(spark, model_folder, tmp_path):
    records = [samples.make_record(1, patient_id=1, diagnoses="Diz, bel")]
    source_path = samples.write_table(
        tmp_path / "records.parquet", "treatment_records", records
    )
    version = embed_texts(
        spark, source_path, str(tmp_path / "out"), load_encoder(spark, model_folder, 3)
    )
    assert to_sorted_tuples(spark.read.parquet(version / "vectors")) == [
        (1, [0.25, 0.25, 0.5], [0, 0, 1], [0, 0, 1])
    ]
