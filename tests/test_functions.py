"""Example-based tests for column expressions. The misspelt and malformed strings are synthetic."""

import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.support import brute_force
from tests.support.frames import evaluate_expression, table
from tests.support.samples import NO_BREAK_SPACE, ZERO_WIDTH_SPACE
from visitprep.functions import numbers, text
from visitprep.functions.labels import split_labels, split_on_commas
from visitprep.functions.probability import chi_square_tail, two_sided_t_tail
from visitprep.functions.similarity import canonicalize_words, is_similar
from visitprep.functions.sql import literal, quote_identifier
from visitprep.plans.conventions import ALLERGENS, SESSION_LEVELS


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_normalize_text_strips_accents_but_keeps_non_decomposable_letters(spark):
    decomposed = unicodedata.normalize("NFD", "Ağrı")
    cases = {
        "Yer Fıstığı": "yer fıstıgı",
        "GRİPİN": "gripin",
        "ﬁ²": "fi2",
        "Ł": "ł",
        decomposed: "agrı",
        None: None,
    }
    whitespace_cases = {
        f"{NO_BREAK_SPACE}a  b\t": "a  b",
        f"{ZERO_WIDTH_SPACE} a": f"{ZERO_WIDTH_SPACE} a",
        " ": "",
    }
    assert_expression_results(
        spark, text.normalize_text("cell"), cases | whitespace_cases
    )


def test_python_udfs_handle_all_null_batch(spark):
    assert_expression_results(
        spark, text.normalize_text(canonicalize_words("cell", ALLERGENS)), {None: None}
    )


@pytest.mark.parametrize("language", ["en", "tr"])
def test_lower_case_ignores_jvm_default_locale(spark, language):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(language))
    try:
        assert_expression_results(
            spark,
            text.lower_case("cell"),
            {value: value.lower() for value in ("AĞRI", "İNME", "AI", "ΟΔΟΣ")},
        )
    finally:
        locale_class.setDefault(original_locale)


def test_clean_text_keeps_letters_numbers_and_underscores(spark):
    cases = {
        "Bel ağrısı, (sağ)": "bel ağrısı sağ",
        "İnme": "i nme",
        "a_b-c²": "a_b c²",
        "!": "",
        None: "",
    }
    assert_expression_results(spark, text.clean_text("cell"), cases)
    assert_expression_results(spark, text.clean_text(text.clean_text("cell")), cases)


def test_spark_and_python_agree_on_word_and_whitespace_characters(spark):
    chars = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in ("Cn", "Co", "Cs")
    ]
    # The last three code points are private-use, unassigned, and uppercase only in later Unicode versions.
    values = [f"a{char}b" for char in [*chars, "\ue000", "\u0378", "\ua7cb"]]
    assert evaluate_expression(spark, text.clean_text("cell"), values) == [
        " ".join(text.extract_words(value)) for value in values
    ]
    candidates = [chr(code) for code in range(0x3001)]
    matches = evaluate_expression(
        spark, col("cell").rlike(text.SPACE_PATTERN), candidates
    )
    assert {char for char, match in zip(candidates, matches) if match} == set(
        text.WHITE_SPACE
    )


def test_replace_cells_matches_whole_values_without_chaining(spark):
    assert_expression_results(
        spark,
        text.replace_cells("cell", {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "a,b": "a,b", None: None},
    )


def test_splits_comma_separated_values(spark):
    assert_expression_results(
        spark,
        split_labels("cell"),
        {
            "A, ,b,a,": ["a", "b", "a"],
            f"{NO_BREAK_SPACE}x \n y\n": ["x \n y"],
            None: [],
        },
    )
    assert_expression_results(
        spark,
        split_on_commas("cell", keep_empty=True),
        {"A, ,b,": ["A", "", "b", ""], "": [""], None: None},
    )


def test_parse_unit_int(any_spark):
    valid = {
        "20Dakika": 20,
        "20": 20,
        f" 020{NO_BREAK_SPACE}Dakika\n": 20,
        "-5 Dakika": -5,
        "+" + "9" * 18: 10**18 - 1,
    }
    invalid = dict.fromkeys(
        ["20 dakika", "12.5 Dakika", "Dakika", "2 0", "４", "9" * 19, "", None]
    )
    assert_expression_results(
        any_spark, numbers.parse_unit_int("cell", "Dakika"), valid | invalid
    )


def test_strict_parsing_raises_on_invalid_values_but_allows_nulls(any_spark):
    strict_expr = numbers.parse_unit_int("cell", "Dakika", strict=True)
    assert_expression_results(any_spark, strict_expr, {"20 Dakika": 20, None: None})
    with pytest.raises(
        SparkRuntimeException, match="not a whole number of Dakika: x Dakika"
    ):
        evaluate_expression(any_spark, strict_expr, ["x Dakika"])


def test_parse_whole_number(any_spark):
    invalid = dict.fromkeys(["41.00", "2.5", " 4", "4\n", "1e3", "?", None])
    assert_expression_results(
        any_spark,
        numbers.parse_whole_number("cell"),
        {"41.0": 41, "-007": -7, "+1": 1} | invalid,
    )


def test_ordinal_code_returns_level_index_not_session_count(spark):
    cases = {
        "1 Seans": 0,
        "8 Seans": 7,
        "9 Seans": None,
        "10 Seans": 8,
        "37 Seans": 22,
        "15 seans": None,
        None: None,
    }
    assert_expression_results(
        spark, numbers.ordinal_code("cell", SESSION_LEVELS), cases
    )


def test_canonicalize_words_at_both_thresholds(spark):
    strict_cases = {
        "POLENN": "polen",
        "Volteren": "voltaren",
        "tozz": "toz",
        "tuz": "tuz",
        "polan": "polan",
        " ": "",
    }
    comma_cases = {"polen, toz": "polen toz", "polen,toz": "polen,toz"}
    assert_expression_results(
        spark, canonicalize_words("cell", ALLERGENS, 85), strict_cases | comma_cases
    )
    assert_expression_results(
        spark,
        canonicalize_words("cell", ALLERGENS, 80),
        {"polan": "polen", "novalgin,toz": "novalgin"},
    )


def test_canonicalize_words_per_label_preserves_delimiters(spark):
    cases = {"polen, toz": "polen,toz", "Volteren,gripin,": "voltaren,gripin,"}
    assert_expression_results(
        spark, canonicalize_words("cell", ALLERGENS, per_label=True), cases
    )


def test_canonicalize_words_prefers_first_fuzzy_match_over_later_exact_match(spark):
    assert_expression_results(
        spark, canonicalize_words("cell", ["polenn", "polen"]), {"polen": "polenn"}
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text("abı🦴", max_size=90)] * 2), min_size=30),
    st.integers(1, 100),
)
def test_is_similar_matches_reference_implementation(spark, pairs, threshold):
    result_df = table(spark, "a string, b string", pairs).select(
        "a", "b", is_similar("a", "b", threshold)
    )
    assert all(
        actual == brute_force.similar(a, b, threshold)
        for a, b, actual in result_df.collect()
    )


@pytest.mark.parametrize(
    ("tail", "statistic", "dof", "chance"),
    [
        (chi_square_tail, 3.841459, 1, 0.05),
        (chi_square_tail, 23.209251, 10, 0.01),
        (chi_square_tail, 0.0, 3, 1.0),
        (chi_square_tail, 1e9, 10**9, 0.499994),
        (two_sided_t_tail, -2.228139, 10, 0.05),
        (two_sided_t_tail, 1.959964, 10**8, 0.05),
    ],
)
def test_tail_probabilities_match_published_critical_values(
    spark, tail, statistic, dof, chance
):
    p_values = evaluate_expression(
        spark, tail(col("cell"), lit(dof)), [statistic, None], "double"
    )
    assert p_values == [pytest.approx(chance, rel=1e-5), None]


def test_literal_round_trips_special_characters(spark):
    texts = ["", "it's", "a\\'b", "${env:HOME}", "x\ny", "ığ", "--"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_quote_identifier_round_trips_special_characters(spark):
    name = "Dept. `A` (2. Kat)"
    assert spark.range(1).toDF(name).selectExpr(quote_identifier(name)).columns == [
        name
    ]
