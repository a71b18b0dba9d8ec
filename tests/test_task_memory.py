"""Tests that per-task memory for the reports stays bounded as the table grows. All records are synthetic."""

import re

import pytest

from tests.support.frames import get_query_plan, to_sorted_tuples
from visitprep.jobs import reports
from visitprep.operators.entities import repartition_for_dedup
from visitprep.plans import exploration, labels
from visitprep.sources.tables import read_records, table_path


def with_rows_per_task(spark, n_rows: int):
    session = spark.newSession()
    session.conf.set("spark.visitprep.rowsPerTask", str(n_rows))
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session


@pytest.mark.parametrize(
    "step",
    [exploration.first_records, lambda df: labels.patient_labels(df, ["conditions"])],
)
def test_partition_count_scales_with_row_count(spark, step):
    df = with_rows_per_task(spark, 100).range(3000)
    result_df = step(
        df.selectExpr(
            "id AS row_id", "id AS patient_id", "'Erkek' AS sex", "'c' AS conditions"
        )
    )
    partition_sizes = [
        n
        for _, n in result_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 150


@pytest.mark.parametrize(
    "step", [exploration.first_records, labels.patient_labels, labels.cases_by_context]
)
def test_large_table_scan_stage_has_no_aggregate_or_sort(spark, odd_dir, step):
    records_df = read_records(spark, odd_dir)
    result_df = step(
        read_records(with_rows_per_task(spark, records_df.count() // 3), odd_dir)
    )
    assert not re.search(
        r"Aggregate|Sort \[", get_query_plan(result_df).rpartition("Exchange")[2]
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(step(records_df))


def test_hot_key_shuffles_one_row_per_batch(spark):
    df = (
        with_rows_per_task(spark, 100)
        .range(0, 1000, 1, 1)
        .selectExpr("7 AS key", "string(NULL) AS cell")
    )
    assert (
        to_sorted_tuples(repartition_for_dedup(df, ["key"], 1000)) == [(7, None)] * 20
    )


def test_reports_are_independent_of_rows_per_task(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "treatment_records")
    records_df = read_records(spark, odd_dir)
    version = reports.explore(
        with_rows_per_task(spark, records_df.count() // 3), source, str(tmp_path)
    )
    expected = {
        "entity_category_counts": exploration.patients_per_category(
            records_df, exploration.first_records(records_df)
        ),
        "label_prevalence_by_group": labels.prevalence_by_sex(
            labels.patient_labels(records_df)
        ),
        "label_counts_by_context": labels.cases_by_context(records_df),
    }
    for name, expected_df in expected.items():
        assert to_sorted_tuples(spark.read.parquet(version / name)) == to_sorted_tuples(
            expected_df
        )
