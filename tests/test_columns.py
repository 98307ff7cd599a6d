"""Tests for column rules, their combinators, and table cleaning."""

import operator
from datetime import date
from functools import partial
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tallymill.functions import columns as rules
from tallymill.operators.cleaning import (
    CleaningRules,
    clean,
    conform_to_schema,
    report_cleaning_losses,
)
from tallymill.sources.tables import from_values
from tests.comparison import assert_same_rows


def assert_column_mapping(spark, rule, sql_type, expected):
    df = from_values(spark, [input_value for input_value, _ in expected], "x", sql_type)
    assert_same_rows(df.select("x", rule("x")), expected)


def test_positive_or_null_keeps_only_positive_numbers_and_nan(spark):
    expected = [
        (1.0, 1.0),
        (0.0, None),
        (-0.0, None),
        (-1.0, None),
        (None, None),
        (nan, nan),
    ]
    assert_column_mapping(spark, rules.positive_or_null, "double", expected)


def test_presence_flag_is_set_for_non_null_values(spark):
    assert_column_mapping(
        spark, rules.presence_flag, "double", [(0.0, 1), (nan, 1), (None, 0)]
    )


def test_is_finite_is_false_for_nan_and_infinity(spark):
    expected = [(0.0, True), (nan, False), (inf, False), (-inf, False), (None, None)]
    assert_column_mapping(spark, rules.is_finite, "double", expected)


def test_date_strings_are_compared_lexicographically(spark):
    accepted = ["1910-01-01", "2200-01-01", "1984-02-30", "2"]
    rejected = ["1909-12-31", "2200-01-01 00:00:01", "junk", "", None]
    expected = [(value, value) for value in accepted] + [
        (value, None) for value in rejected
    ]
    assert_column_mapping(spark, rules.plausible_date, "string", expected)


def test_date_bounds_are_configurable(spark):
    rule = partial(rules.plausible_date, earliest="2000-01-01", latest="2000-12-31")
    assert_column_mapping(
        spark, rule, "date", [(date(1999, 12, 31), None), (date(2000, 1, 1),) * 2]
    )


@pytest.mark.parametrize("sql_type", ["timestamp", "timestamp_ntz"])
def test_timestamp_upper_bound_is_midnight(spark, sql_type):
    df = from_values(
        spark, ["2200-01-01 00:00:00", "2200-01-01 00:00:01"], "x", "string"
    )
    valid_df = df.filter(rules.plausible_date(F.col("x").cast(sql_type)).isNotNull())
    assert_same_rows(valid_df, [("2200-01-01 00:00:00",)])


def test_prefixes_are_matched_literally(spark):
    rule = partial(rules.lacks_prefixes, prefixes=["a_", "b.", "%"])
    expected = [
        ("a_1", False),
        ("ax", True),
        ("bx", True),
        ("%", False),
        ("", True),
        (None, None),
    ]
    assert_column_mapping(spark, rule, "string", expected)


def test_recode_uses_first_match_even_if_it_maps_to_null(spark):
    rule = partial(
        rules.recode, pairs=[(0, "a"), (1, None), (2, "c"), (1, "late"), (0, "late")]
    )
    assert_column_mapping(
        spark, rule, "int", [(0, "a"), (1, None), (2, "c"), (3, None), (None, None)]
    )


def test_recode_supports_default_via_otherwise(spark):
    def encode_indicator(column):
        return rules.recode(column, [("B", 1)]).otherwise(0)

    assert_column_mapping(
        spark, encode_indicator, "string", [("B", 1), ("b", 0), (None, 0)]
    )


def test_fill_missing_replaces_placeholders_and_nulls(spark):
    rule = partial(rules.fill_missing, placeholder="", default="S")
    assert_column_mapping(
        spark, rule, "string", [("Q", "Q"), (" ", " "), ("", "S"), (None, "S")]
    )


def test_fold_reduces_left_to_right(spark):
    df = spark.createDataFrame([(10, 3, 2)], "a int, b int, c int")
    difference = rules.fold(["a", "b", "c"], rules.as_column, operator.sub)
    weighted = rules.fold(
        [("a", 2), ("c", 5)], lambda pair: F.col(pair[0]) * pair[1], operator.add
    )
    assert_same_rows(df.select(difference, weighted), [(5, 30)])


def test_apply_to_pairs_renames_columns_by_default(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    swapped_df = df.select(rules.apply_to_pairs([("a", "b"), ("b", "a")]))
    assert swapped_df.first().asDict() == {"b": 1, "a": 2}


@pytest.mark.parametrize(
    "combinator",
    [
        rules.all_true,
        rules.any_true,
        rules.total,
        partial(rules.lacks_prefixes, "x"),
        partial(rules.recode, "x"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_combinators_reject_empty_list_or_bare_string(combinator):
    with pytest.raises(ValueError, match="at least one"):
        combinator([])
    with pytest.raises(TypeError, match="expected a list"):
        combinator("abc")


def test_derived_columns_use_cleaned_values(spark):
    df = spark.createDataFrame(
        [(-1, 2, True, None)], "a int, b int, p boolean, q boolean"
    )
    cleaning_rules = CleaningRules(
        positive=["a"],
        presence=[("a", "has_a")],
        totals={"sum": ["a", "b"]},
        all_flags={"both": ["p", "q"]},
        any_flags={"either": ["p", "q"]},
    )
    assert_same_rows(
        clean(df, cleaning_rules), [(None, 2, True, None, 0, None, None, True)]
    )
    assert_same_rows(clean(df, CleaningRules()), df)


def test_conform_to_schema_returns_null_for_failed_casts(spark):
    df = from_values(spark, ["12", "twelve", "99999999999"], "text", "string")
    assert_same_rows(
        conform_to_schema(df, [("text", "n", "int")]), [(12,), (None,), (None,)]
    )


def test_loss_report_requires_at_least_one_column(spark):
    with pytest.raises(ValueError, match="at least one"):
        report_cleaning_losses(spark.range(1), [], [])
