"""Tests for column functions on edge cases that break naive implementations."""

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import arrays, numeric, text, times
from tallyloom.functions.labels import LabeledBins, match_first_rule
from tallyloom.plans.market.quotes import percent_change, price_difference
from tallyloom.sources.literals import create_single_column_table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = create_single_column_table(spark, values, f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_percent_rounds_half_up_and_returns_null_for_zero_denominator(evaluate):
    assert evaluate(numeric.percent(F.lit(23), "x", 1), "int", [80, 0, None]) == [
        28.8,
        None,
        None,
    ]


def test_clip_preserves_null(evaluate):
    assert evaluate(numeric.clip("x", 0, 5), "int", [-1, 3, 9, None]) == [0, 3, 5, None]


def test_parse_plain_decimal_rejects_other_formats(evaluate):
    values = ["-1.50", "7", "1,024", "1e3", "5.", "5\n", "５", "NaN"]
    assert (
        evaluate(numeric.parse_plain_decimal("x"), "string", values)
        == [-1.5, 7.0] + [None] * 6
    )


def test_price_arithmetic_rounds_half_away_from_zero(evaluate):
    assert evaluate(percent_change("x", F.lit(8.0)), "double", [8.01, 7.99]) == [
        0.13,
        -0.13,
    ]
    differences = evaluate(price_difference("x", F.lit(10.0)), "double", [10.075, 1e15])
    assert differences == [0.08, 1e15 - 10]


@pytest.mark.parametrize(("inclusive", "at_bound"), [(True, "high"), (False, "low")])
def test_labeled_bins_handle_boundaries_and_null(evaluate, inclusive, at_bound):
    bins = LabeledBins({"high": 5}, lowest="low", inclusive=inclusive)
    assert evaluate(bins.of("x"), "int", [6, 5, None]) == ["high", at_bound, "low"]


def test_rule_order_takes_precedence_over_match_position(evaluate):
    label_col = match_first_rule("x", [("first", "b"), ("second", "a")])
    assert evaluate(label_col, "string", ["ab", "a", "c"]) == ["first", "second", None]


def test_contains_keyword_treats_wildcards_as_literals(evaluate):
    actual = evaluate(
        text.contains_keyword("x", "a.%"), "string", ["xA.%", "ab%", None]
    )
    assert actual == [True, False, None]


@pytest.mark.parametrize(
    ("dictionary", "tokens"),
    [
        (["ab", "abc", "cd"], ["x", "abc", "d", "y"]),
        ([], ["xabcd", "y"]),
        (["d/y"], ["xabcd", "y"]),
    ],
)
def test_dictionary_tokenizer_uses_leftmost_longest_match(evaluate, dictionary, tokens):
    tokens_col = F.array_remove(text.tokenize_with_dictionary("x", dictionary, "/"), "")
    assert evaluate(tokens_col, "string", ["xabcd/y"]) == [tokens]


def test_formats_durations_and_magnitudes(evaluate):
    assert evaluate(text.format_duration("x"), "bigint", [59, 60, 125]) == [
        "59分钟",
        "1小时0分",
        "2小时5分",
    ]
    magnitudes = evaluate(
        text.format_magnitude("x"), "double", [3.2e8, 25000.0, 9999.0, None]
    )
    assert magnitudes == ["3.20亿", "3万", "9999", None]


def test_array_mode_breaks_ties_by_first_occurrence(evaluate):
    values = [[2, 1, 1, 2], [3, 1, 1], []]
    assert evaluate(arrays.array_mode("x"), "array<int>", values) == [2, 1, None]


def test_timestamp_functions_ignore_session_timezone_dst(evaluate):
    instant = times.ntz_to_instant(times.epoch_to_timestamp_ntz("x"))
    round_tripped = times.epoch_to_timestamp_ntz(F.unix_seconds(instant))
    minute = times.truncate_to_minute(round_tripped).cast("string")
    actual = evaluate(minute, "bigint", [1741487430, 2**62])
    assert actual == ["2025-03-09 02:30:00", None]
