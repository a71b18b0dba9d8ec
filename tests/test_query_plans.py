"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from tests.support.frames import get_query_plan
from visitprep.queries.catalog import named_queries

QUERIES = named_queries()


@pytest.fixture
def plan(spark, small_dir):
    return lambda name: get_query_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "group_split",
        "clean_text",
        "parse_unit_int",
        "explode_labels",
        "multi_hot",
        "standard_scale",
        "ordinal_map",
    ],
)
def test_row_wise_queries_have_no_shuffle_join_or_python_udf(plan, name):
    assert not re.search("Exchange|Join|Python", plan(name))


@pytest.mark.parametrize("name", ["normalize_text", "fuzzy_canonicalize", "embed_text"])
def test_udf_queries_use_one_arrow_eval_and_no_shuffle(plan, name):
    assert re.findall(r"\w*EvalPython|Exchange", plan(name)) == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "name",
    [
        "profile_table",
        "missing_summary",
        "nullity_correlation",
        "missingness_welch",
        "label_prevalence",
    ],
)
def test_multi_column_reports_scan_once(plan, name):
    assert plan(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["dedup_by_key", "dedup_rows", "entity_profile", "group_mode", "group_concat"],
)
def test_partial_aggregation_precedes_every_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange") == len(
        re.findall(r"Exchange .*\n.*Aggregate.*partial_", plan_text)
    )
    assert "Window" not in plan_text


def test_scan_prunes_columns_and_pushes_down_filters(plan):
    assert re.search(
        r"FileScan parquet \[patient_id#\w+,sex#\w+,diagnoses#\w+\].*IsNotNull\(sex\)",
        plan("top_k_labels"),
    )
