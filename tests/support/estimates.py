"""Error-bound checks for approximate queries. Each takes the query result and an ``Expected`` instance."""

import math
import re
import statistics
from collections import Counter

import numpy as np
import onnxruntime
from tokenizers import Tokenizer

from tests.support.brute_force import TEXT_COLUMNS, group_rows, non_null_values, pieces
from visitprep.schema import RECORDS_SCHEMA


def _finite_values(rows, column) -> list[float]:
    return [value for value in non_null_values(rows, column) if math.isfinite(value)]


def _assert_quantile_rank(values, estimate, share) -> None:
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values) <= (share + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values) >= (share - 0.001) * len(values) - 1
    )


def approx_profile_table(result, expected):
    assert sorted(non_null_values(result, "column_name")) == sorted(RECORDS_SCHEMA)
    for row in result:
        values = non_null_values(expected.records, row["column_name"])
        exact_count = len(set(values))
        assert (row["n_rows"], row["n_missing"]) == (
            len(expected.records),
            len(expected.records) - len(values),
        )
        assert abs(row["n_distinct"] - exact_count) <= max(0.05 * exact_count, 1)
        assert min(exact_count, 1) <= row["n_distinct"] <= len(values)


def approx_label_prevalence(result, expected):
    mentions = [
        (column, label.lower(), row["patient_id"])
        for row in expected.records
        for column in ("conditions", "allergies", "diagnoses", "sites")
        for label in pieces(row[column])
    ]
    patient_counts = Counter(mention[:2] for mention in set(mentions))
    assert {
        (row["column_name"], row["label"]): row["mentions"] for row in result
    } == Counter(m[:2] for m in mentions)
    for row in result:
        exact_count = patient_counts[row["column_name"], row["label"]]
        assert abs(row["patients"] - exact_count) <= max(0.1 * exact_count, 3)
        assert 1 <= row["patients"] <= row["mentions"]


def approx_numeric_summary(result, expected):
    rows_by_column = group_rows(result, "column_name")
    for column in ("l_quantity", "l_extendedprice", "l_discount", "l_tax"):
        values = _finite_values(expected.table("lineitem"), column)
        rows = sorted(rows_by_column[column,], key=lambda row: row["pct"])
        assert non_null_values(rows, "pct") == (
            [5, *range(10, 100, 10), 95, 99, 100] if values else []
        )
        assert non_null_values(rows, "estimate") == sorted(
            non_null_values(rows, "estimate")
        )
        for row in rows:
            assert row["n"] == len(values)
            assert row["pct"] < 100 or row["estimate"] == max(values)
            _assert_quantile_rank(values, row["estimate"], row["pct"] / 100)


def approx_outlier_fences(result, expected):
    values_by_type = {
        event_type: _finite_values(rows, "value")
        for (event_type,), rows in group_rows(
            expected.table("events"), "event_type"
        ).items()
    }
    expected_types = [
        event_type
        for event_type, values in values_by_type.items()
        if event_type is not None and values
    ]
    assert sorted(row["event_type"] for row in result) == sorted(expected_types)
    for row in result:
        values, margin = values_by_type[row["event_type"]], 1.5 * (
            row["q3"] - row["q1"]
        )
        _assert_quantile_rank(values, row["q1"], 0.25)
        _assert_quantile_rank(values, row["q3"], 0.75)
        assert (row["n"], row["low_fence"], row["high_fence"]) == (
            len(values),
            row["q1"] - margin,
            row["q3"] + margin,
        )
        assert row["n_outliers"] == sum(
            not row["low_fence"] <= value <= row["high_fence"] for value in values
        )


def predict_sessions(result, expected):
    splits = group_rows(expected.feature_job(), "side")
    targets = {row["row_id"]: row["target"] for row in splits["test",]}
    assert sorted((row["row_id"], row["target"]) for row in result) == sorted(
        targets.items()
    )
    assert all(0 <= row["predicted"] <= 22 for row in result)
    labelled_rows = [row for row in result if row["target"] is not None]
    if len(labelled_rows) >= 1000:
        train_mean = statistics.fmean(non_null_values(splits["train",], "target"))
        error = math.dist(
            non_null_values(labelled_rows, "target"),
            non_null_values(labelled_rows, "predicted"),
        )
        assert error <= 0.95 * math.dist(
            non_null_values(labelled_rows, "target"), [train_mean] * len(labelled_rows)
        )


def embed_text_pretrained(result, expected):
    """Check that embeddings of single-window texts match unbatched inference, within float32 rounding error."""
    counts = Counter(
        (column, row[column]) for row in expected.records for column in TEXT_COLUMNS
    )
    assert (
        len(result) == len(counts)
        and {(row["column_name"], row["text"]): row["n_rows"] for row in result}
        == counts
    )
    encoder_files = {
        row["file_name"]: row["file_body"] for row in expected.table("encoder_files")
    }
    model = onnxruntime.InferenceSession(encoder_files["model.onnx"])
    tokenizer = Tokenizer.from_buffer(encoder_files["tokenizer.json"])
    for row in result:
        ids = np.array(
            [
                tokenizer.encode(
                    " ".join(re.findall(r"\w+", (row["text"] or "").lower()))
                ).ids
            ]
        )
        inputs = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": np.zeros_like(ids),
        }
        assert len(row["embedding"]) == 768
        if ids.size < 512:
            hidden_states = model.run(
                None,
                {
                    model_input.name: inputs[model_input.name]
                    for model_input in model.get_inputs()
                },
            )[0]
            np.testing.assert_allclose(
                row["embedding"], hidden_states[0].mean(axis=0), atol=1e-4
            )
