"""Example-based tests for estimators and their persisted state."""

import numpy as np
import pytest
from tests.support.frames import table, to_sorted_tuples
from visitprep.operators.impute import ModeFill, ModeImputerModel
from visitprep.operators.reshape import split_features_target


def create_values_df(spark, values, dtype="string"):
    return table(spark, f"line int, c {dtype}", enumerate(values))


def test_features_exclude_columns_named_after_target(spark):
    df = spark.range(1).selectExpr(
        "id", "1 AS a", "2 AS A", "3 AS goal", "4 AS log_goal"
    )
    features_df, target_df = split_features_target(df, "goal", ["id"])
    assert (
        features_df.columns,
        to_sorted_tuples(features_df),
        to_sorted_tuples(target_df),
    ) == (["id", "a", "A"], [(0, 1, 2)], [(0, 3)])
