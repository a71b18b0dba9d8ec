"""Tests for shuffle volume in joins with large tables. All rows here, including the malformed text, are synthetic."""

import re

import pytest

from tests.support.frames import get_query_plan, table, to_sorted_tuples
from visitprep.operators import impute
from visitprep.operators.joins import lookup_join
from visitprep.plans import cleaning
from visitprep.runtime.limits import BROADCAST_BYTES
from visitprep.runtime.scratch import Measured
from visitprep.sources.tables import read_records


def with_large_size_stats(df) -> Measured:
    return Measured(df, 10**9, 10**12)


@pytest.mark.parametrize("n_rows", [36, 3600], ids=["few_rows", "hot_keys"])
def test_packed_strings_round_trip_byte_for_byte(spark, n_rows):
    values_sql = (
        "array(NULL, '', 'sağ diz', char(31), 'a' || char(31) || 'b', string(X'ff'))"
    )
    df = spark.range(n_rows).selectExpr(
        "id",
        "id % 5 AS key",
        f"{values_sql}[int(id % 6)] AS `a.b`",
        f"{values_sql}[int(id DIV 6 % 6)] AS c",
    )
    joined_df = lookup_join(
        df,
        with_large_size_stats(spark.range(3).selectExpr("id AS key", "'x' AS d")),
        ["key"],
        "id",
        packed=True,
    )
    select_exprs = ("id", "hex(`a.b`)", "hex(c)")
    assert to_sorted_tuples(
        joined_df.selectExpr(*select_exprs, "d")
    ) == to_sorted_tuples(df.selectExpr(*select_exprs, "if(key < 3, 'x', NULL)"))


def test_cleaning_packs_string_columns_before_shuffle(
    strained_spark, odd_dir, monkeypatch
):
    plans, original_stage = [], cleaning.stage
    monkeypatch.setattr(
        cleaning,
        "stage",
        lambda df: plans.append(get_query_plan(df)) or original_stage(df),
    )
    records_df = read_records(strained_spark, odd_dir)
    cleaning.Repairs(
        cleaning.build_patient_lookup(records_df),
        impute.ModeImputerModel([], [], "row_id"),
    ).clean(records_df)
    assert re.search(
        r"Exchange hashpartitioning\(patient_id.* AS _packed", plans[0], re.DOTALL
    )


def test_join_partition_count_scales_with_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.visitprep.rowsPerTask", "2000")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    df = session.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup = with_large_size_stats(
        session.range(60_000).selectExpr("int(id) AS key", "id AS same")
    )
    joined_df = lookup_join(df, lookup, ["key"], "id")
    partition_ids_df = (
        joined_df.checkpoint()
        .filter("key = same")
        .selectExpr("spark_partition_id() AS task")
    )
    partition_sizes = [n for _, n in partition_ids_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 5000


def test_rows_fully_imputed_by_one_large_mode_table_skip_next_shuffle(
    spark, monkeypatch
):
    measured_dfs = []
    original_measure = impute.measure
    monkeypatch.setattr(
        impute, "measure", lambda df: measured_dfs.append(df) or original_measure(df)
    )
    mode_tables = [
        with_large_size_stats(table(spark, f"{key} int, site string", [(1, key)]))
        for key in "ab"
    ]
    model = impute.ModeImputerModel(
        [impute.ModeFill("site", [key]) for key in "ab"], mode_tables, "n"
    )
    rows = [(1, 1, 1, "own"), (2, 1, 1, None), (3, 2, 1, None), (4, None, 2, None)]
    imputed_df = model.transform(table(spark, "n int, a int, b int, site string", rows))
    assert to_sorted_tuples(imputed_df.select("n", "site")) == [
        (1, "own"),
        (2, "a"),
        (3, "b"),
        (4, None),
    ]
    assert to_sorted_tuples(measured_dfs[1].select("n")) == [(3,), (4,)]


def test_modes_not_needed_for_imputation_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, "2000")
    mode_table = with_large_size_stats(
        session.range(50_000).selectExpr("int(id) AS key", "string(id) AS value")
    )
    df = session.range(1000).selectExpr("id", "id % 5 AS key", "string(NULL) AS value")
    imputed_df = impute.ModeImputerModel(
        [impute.ModeFill("value", ["key"])], [mode_table], "id"
    ).transform(df)
    assert "SortMergeJoin" not in get_query_plan(imputed_df)
    assert to_sorted_tuples(imputed_df) == [(n, n % 5, str(n % 5)) for n in range(1000)]
