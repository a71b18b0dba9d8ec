"""Tests for the train/test split by entity."""

import math
from fractions import Fraction
from hashlib import md5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.frames import get_query_plan, table
from visitprep.operators import split
from visitprep.operators.split import TEST, exact_split, filter_split, hash_split


def get_test_entities(df, boundary) -> set:
    return {row.entity for row in filter_split(boundary.assign(df), TEST).collect()}


def expected_test_entities(entities, share: float, seed: int) -> set:
    sorted_entities = sorted(
        set(entities), key=lambda entity: md5(f"{seed}:{entity}".encode()).hexdigest()
    )
    return set(
        sorted_entities[: math.ceil(Fraction(str(share)) * len(sorted_entities))]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.sampled_from([0.01, 0.3, 0.5, 0.99]),
    st.integers(0, 99),
)
def test_exact_split_selects_first_entities_in_hash_order(spark, entities, share, seed):
    df = table(spark, "entity bigint", zip(entities * 2))
    assert get_test_entities(
        df, exact_split(df, "entity", share, seed)
    ) == expected_test_entities(entities, share, seed)


def test_exact_split_handles_boundary_inside_and_at_end_of_large_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(split, "_BUCKETS_PER_DOUBLING", 1)
    df = spark.range(20_000).toDF("entity")
    boundaries = [exact_split(df, "entity", 0.3, seed) for seed in range(3)]
    assert {boundary.last_entity is None for boundary in boundaries} == {False, True}
    for boundary in boundaries:
        assert get_test_entities(df, boundary) == expected_test_entities(
            range(20_000), 0.3, boundary.seed
        )


@pytest.mark.parametrize(
    ("n", "share", "in_test"), [(11, 0.3, 4), (10, 0.3, 3), (100, 0.07, 7), (1, 0.3, 1)]
)
def test_split_size_is_rounded_up_without_floating_point_error(
    spark, n, share, in_test
):
    df = spark.range(n).toDF("entity")
    assert len(get_test_entities(df, exact_split(df, "entity", share))) == in_test


def test_string_and_null_entities_each_count_once(spark):
    df = table(spark, "entity string", zip([None, None, "", "a", "b", "b"]))
    assert len(get_test_entities(df, exact_split(df, "entity", 0.5))) == 2
    assert None in get_test_entities(df, exact_split(df, "entity", 0.9))


def test_hash_split_approximates_share_without_shuffle(spark):
    df = hash_split("id").assign(spark.range(40_000))
    assert filter_split(df, TEST).count() / 40_000 == pytest.approx(0.3, abs=0.01)
    assert "Exchange" not in get_query_plan(df)


@pytest.mark.parametrize("share", [0, 1, 30])
def test_rejects_out_of_range_share(share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        hash_split("entity", share)
