"""Tests for the shuffle, storage and memory footprint of jobs. All records here are synthetic."""

import gzip
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import samples
from tests.support.frames import get_query_plan, table, to_sorted_tuples
from tests.support.tiny_model import write_model
from visitprep.operators import impute, repeats
from visitprep.operators.entities import first_row_per_key
from visitprep.operators.transformer import TransformerEncoder
from visitprep.plans import cleaning, exploration, review
from visitprep.runtime.limits import BROADCAST_BYTES
from visitprep.runtime.scratch import Measured, measure, stage


def test_staged_tables_use_zstd_compression(spark):
    paths = [
        Path(uri.removeprefix("file://"))
        for uri in stage(spark.range(1000)).inputFiles()
    ]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in paths
    } == {"ZSTD"}


def create_visits(spark, data_dir):
    """Create three duplicate records for each of 40 patients. Patients 0 and 39 are identical except for their IDs."""
    fields = {
        "sites": "bel",
        "duration": "5",
        "treatment": "t",
        "conditions": "c",
        "allergies": "POLEN",
    }
    rows = [
        samples.make_record(
            n,
            patient_id=n % 40,
            diagnoses=f"d{n % 40 % 39}",
            sessions=f"{1 + n % 40 % 3} Seans",
            **fields,
        )
        for n in range(120)
    ]
    source_path = samples.write_table(
        data_dir / "records.parquet", "treatment_records", rows
    )
    return spark.read.parquet(source_path).withColumn("side", lit("train"))


def spy_on_calls(monkeypatch, target, name: str) -> list:
    """Patch a function with a spy and return a list that collects the first argument of each call."""
    first_args, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda first, *rest: first_args.append(first) or original(first, *rest),
    )
    return first_args


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with lookup table broadcasting disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, "-1")
    return session


def test_cleaning_reshuffles_only_cross_patient_duplicate_candidates(
    shuffling_spark, tmp_path, monkeypatch
):
    records_df = create_visits(shuffling_spark, tmp_path)
    dedup_inputs = spy_on_calls(monkeypatch, repeats, "merge_equal_rows")
    staged_dfs = spy_on_calls(monkeypatch, cleaning, "stage")
    cleaned_df = cleaning.Repairs.learn(records_df).clean(records_df)
    assert to_sorted_tuples(cleaned_df.select("row_id")) == [(n,) for n in range(39)]
    assert to_sorted_tuples(dedup_inputs[0].select("row_id")) == [(0,), (39,)]
    assert not re.search(
        r"Exchange hashpartitioning\(.*sites", get_query_plan(staged_dfs[0])
    )


@pytest.mark.parametrize("words", [1, repeats.BITMAP_WORDS])
def test_hash_collisions_and_saturated_bitmap_do_not_drop_distinct_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    rows = [(n, str(n % 700), "") for n in range(1000)] + [
        (1000, "a", None),
        (1001, None, "a"),
        (1002, None, "a"),
    ]
    deduplicated_df = repeats.drop_sparse_duplicates(
        table(spark, "line int, one string, other string", rows), "line"
    )
    assert to_sorted_tuples(deduplicated_df) == rows[:700] + rows[1000:1002]


def test_lineage_joins_only_cross_patient_duplicate_candidates(
    shuffling_spark, tmp_path, monkeypatch
):
    records_df = create_visits(shuffling_spark, tmp_path).withColumn(
        "side", expr("if(patient_id < 30, 'train', 'test')")
    )
    join_inputs = spy_on_calls(monkeypatch, review, "lookup_join")
    lineage_df = review.trace_record_lineage(records_df).select(
        "row_id", "fate", "kept_row_id", "train_row_id"
    )
    expected = [
        (n, "kept" if n < 40 else "merged", n % 40, 0 if n % 40 == 39 else None)
        for n in range(120)
    ]
    assert to_sorted_tuples(lineage_df) == expected
    assert join_inputs[0].count() == 6


def test_patient_lookup_uses_one_shuffle_and_one_python_eval(
    spark, tmp_path, monkeypatch
):
    measured_dfs = spy_on_calls(monkeypatch, cleaning, "measure")
    lookup = cleaning.build_patient_lookup(create_visits(spark, tmp_path))
    assert to_sorted_tuples(lookup.frame) == [
        (patient_id, "c", "polen", None, None) for patient_id in range(40)
    ]
    assert re.findall(r"\w*EvalPython|Exchange", get_query_plan(measured_dfs[0])) == [
        "Exchange",
        "ArrowEvalPython",
    ]


def test_rows_fully_imputed_by_small_mode_tables_skip_large_table_shuffle(
    spark, monkeypatch
):
    small_modes = measure(table(spark, "key int, one string", [(1, "x")]))
    large_modes = Measured(
        table(spark, "key int, other string", [(1, "y")]), 10**9, 10**12
    )
    model = impute.ModeImputerModel(
        [impute.ModeFill(name, ["key"]) for name in ("one", "other")],
        [small_modes, large_modes],
        "n",
    )
    df = table(
        spark,
        "n int, key int, one string, other string",
        [(1, 1, None, "b"), (2, 1, None, None)],
    )
    measured_dfs = spy_on_calls(monkeypatch, impute, "measure")
    assert to_sorted_tuples(model.transform(df)) == [(1, 1, "x", "b"), (2, 1, "x", "y")]
    assert to_sorted_tuples(measured_dfs[0].select("n")) == [(2,)]


def test_fit_mode_imputer_does_not_shuffle_all_input_columns_together(
    spark, tmp_path, monkeypatch
):
    staged_dfs = spy_on_calls(monkeypatch, impute, "stage")
    model = cleaning.fit_mode_imputer(create_visits(spark, tmp_path))
    assert to_sorted_tuples(model.tables[0].frame) == [("t", "d0")]
    assert "Exchange" not in get_query_plan(staged_dfs[0])


def test_clean_records_independently_clusters_identical_texts(spark, tmp_path):
    records_df = create_visits(spark, tmp_path)
    texts = [
        row.diagnoses
        for row in cleaning.clean_records_independently(
            records_df, cleaning.fit_mode_imputer(records_df)
        ).collect()
    ]
    assert len(texts) == 120 and texts == sorted(texts)


def test_encoder_limits_padded_tokens_per_batch(spark, tmp_path, monkeypatch):
    model_dir = write_model(
        tmp_path / "model",
        {"[UNK]": [0.0], "[CLS]": [0.0], "[SEP]": [0.0], "bel": [1.0]},
    )
    encode = TransformerEncoder(model_dir, dimensions=1).loader(spark)()
    batches = spy_on_calls(monkeypatch, encode, "_summed_states")
    lengths = [1, 500] * 40
    np.testing.assert_allclose(
        encode(["bel " * n for n in lengths]), [[n / (n + 2)] for n in lengths]
    )
    assert max(len(windows) * max(map(len, windows)) for windows in batches) <= 1024


@pytest.mark.parametrize("order", ["-id", "struct(-id DIV 7 AS file, -id AS line)"])
def test_first_row_per_key_filters_before_sorting(any_spark, order):
    df = any_spark.range(1000).selectExpr(
        "id", "nullif(id % 4, 0) AS key", f"{order} AS place"
    )
    first_rows_df = first_row_per_key(df, ["key"], "place").drop("place")
    assert (
        re.findall(
            r"Sort \[|Filter", get_query_plan(first_row_per_key(df, ["key"], "place"))
        )[-1]
        == "Filter"
    )
    assert to_sorted_tuples(first_rows_df) == [
        (996, None),
        (997, 1),
        (998, 2),
        (999, 3),
    ]


def test_patient_reports_filter_before_sorting_and_prune_columns(spark, tmp_path):
    plan = get_query_plan(
        exploration.first_records(create_visits(spark, tmp_path)).select("sex")
    )
    assert re.findall(r"Sort \[|Filter ", plan)[-2:] == ["Sort [", "Filter "]
    assert re.search(r"FileScan parquet \[row_id#\w+,patient_id#\w+,sex#\w+\]", plan)
