"""Example-based tests for per-entity operators and mode imputation."""

import pytest

from tests.support.frames import table, to_sorted_tuples
from visitprep.operators import entities
from visitprep.operators.impute import ModeFill, ModeImputer, group_modes
from visitprep.runtime.scratch import measure


@pytest.fixture
def notes(any_spark):
    rows = [
        (1, 1, None),
        (2, 1, "b"),
        (3, 1, "a,b"),
        (4, 1, "b"),
        (5, 2, None),
        (6, None, "x"),
        (7, None, None),
    ]
    return table(any_spark, "line int, who int, `the note` string", rows)


def column(df) -> list:
    return [row[-1] for row in to_sorted_tuples(df)]


def test_consolidate_values_compares_whole_values_and_skips_null_keys(notes):
    result_df = entities.consolidate_values(notes, ["who"], "line", ["the note"])
    assert result_df.columns == notes.columns
    assert column(result_df) == ["b,a,b"] * 4 + [None, "x", None]


def test_first_and_last_row_keep_nulls_and_first_non_null_skips_them(notes):
    assert to_sorted_tuples(entities.first_row_per_key(notes, ["who"], "line")) == [
        (1, 1, None),
        (5, 2, None),
        (6, None, "x"),
    ]
    assert to_sorted_tuples(entities.last_row_per_key(notes, ["who"], ["line"])) == [
        (4, 1, "b"),
        (5, 2, None),
        (7, None, None),
    ]
    assert to_sorted_tuples(
        entities.first_non_null_values(notes, ["who"], "line", ["the note"])
    ) == [(None, "x"), (1, "b"), (2, None)]


def test_fill_from_entity_fills_only_nulls_and_is_idempotent(notes):
    filled_df = entities.fill_from_entity(notes, ["who"], "line", ["the note"])
    assert column(filled_df) == ["b", "b", "a,b", "b", None, "x", None]
    assert to_sorted_tuples(
        entities.fill_from_entity(filled_df, ["who"], "line", ["the note"])
    ) == to_sorted_tuples(filled_df)


def test_fill_from_lookup_skips_columns_missing_from_either_side(any_spark, notes):
    lookup = measure(table(any_spark, "who int, elsewhere string", [(1, "e")]))
    result_df = entities.fill_from_lookup(
        notes, lookup, ["who"], "line", fill=["the note", "elsewhere"]
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(notes)


def test_concat_in_order_preserves_order_across_buckets(spark):
    lines = [index * 20_000 for index in range(-20, 20)]
    df = table(
        spark,
        "line bigint, who int, word string",
        [(line, 1, str(line)) for line in lines],
    )
    assert to_sorted_tuples(entities.concat_in_order(df, ["who"], "line", "word")) == [
        (1, ",".join(map(str, lines)), 40)
    ]


def test_deduplication_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    df = table(
        spark,
        "line int, cell string",
        [(3, None), (1, None), (2, ""), (4, "a"), (5, "A")],
    )
    assert to_sorted_tuples(entities.merge_equal_rows(df, "line")) == [
        (1, None, 2),
        (2, "", 1),
        (4, "a", 1),
        (5, "A", 1),
    ]


def test_group_modes_breaks_ties_by_smallest_code_point(spark):
    rows = [(1, value) for value in ("b", "a", "Ç", "Z", None, None)] + [
        (2, None),
        (None, "a"),
        (3, "🦴"),
        (3, "Ｚ"),
    ]
    modes_df = group_modes(table(spark, "key int, cell string", rows), ["key"], "cell")
    assert to_sorted_tuples(modes_df) == [
        (1, "Z", 1, 6),
        (2, None, 0, 1),
        (3, "Ｚ", 1, 2),
    ]


def test_imputer_skips_null_keys_unseen_keys_and_all_null_groups(any_spark):
    schema = "line int, key string, cell string"
    train_df = table(
        any_spark, schema, [(1, "k", "a"), (2, "blank", None), (3, None, "n")]
    )
    test_df = table(
        any_spark,
        schema,
        [
            (1, "k", None),
            (2, "k", "b"),
            (3, "blank", None),
            (4, None, None),
            (5, "new", None),
        ],
    )
    model = ModeImputer([ModeFill("cell", ["key"])], "line").fit(train_df)
    assert column(model.transform(test_df)) == ["a", "b", None, None, None]


@pytest.mark.parametrize(("chained", "filled"), [(True, "many"), (False, "one")])
def test_chained_imputer_fits_on_previously_imputed_values(any_spark, chained, filled):
    rows = [
        (1, "t", "d", "one"),
        (2, "t", None, "many"),
        (3, "t", None, "many"),
        (4, "t", None, None),
    ]
    df = table(any_spark, "line int, a string, b string, c string", rows)
    model = ModeImputer(
        [ModeFill("b", ["a"]), ModeFill("c", ["a", "b"])], "line", chained
    ).fit(df)
    assert to_sorted_tuples(model.transform(df))[-1] == (4, "t", "d", filled)
