"""Tests for column expressions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from panelsmith.functions import dates, numbers, rules, tails
from panelsmith.functions.rates import Percentage, PerHead
from panelsmith.functions.sql import identifier, literal
from panelsmith.session import create_small_df
from tests.support import collect_rows


def evaluate(spark, expression, values, data_type="double"):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in collect_rows(df.select(expression))]


def test_parse_numbers_accepts_only_finite_decimals(spark):
    valid = {" 12 ": 12.0, "-.5": -0.5, "+5.": 5.0, "1E-2": 0.01}
    invalid = [
        "",
        ".",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "3d",
        "0x10",
        "1,204",
        "１２",
        "4\n",
        "\t4",
        None,
    ]
    parsed = evaluate(
        spark, numbers.parse_numbers(array("x"))[0], [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_round_half_even_matches_numpy(spark):
    values = [0.005, 0.015, 0.025, 1.015, 2.675, -1.005, 1e15 + 0.5]
    assert (
        evaluate(spark, numbers.round_half_even(col("x"), 2), values)
        == np.round(values, 2).tolist()
    )


def test_round_to_long_rounds_half_even_and_saturates(spark):
    max_count = int(numbers.MAX_COUNT)
    values = [0.5, 1.5, 2.5, -2.5, None, 1e300, float("-inf")]
    assert evaluate(spark, numbers.round_to_long(col("x")), values) == [
        0,
        2,
        2,
        -2,
        0,
        max_count,
        -max_count,
    ]


def test_clamp_preserves_nulls(spark):
    assert evaluate(
        spark, numbers.clamp(col("x"), 0, 100), [-1.0, 50.0, 101.0, None]
    ) == [0, 50, 100, None]


def test_strict_date_parsing_rejects_whitespace_and_timestamps(spark):
    date_strings = [
        "2020-02-29",
        "2021-02-29",
        " 2020-02-29",
        "2020-02-29 10:00:00",
        "0000-01-01",
    ]
    day = dt.date(2020, 2, 29)
    assert evaluate(spark, dates.parse_iso_date("x"), date_strings, "string") == [
        day,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(
        spark, dates.parse_iso_date_lenient("x"), date_strings, "string"
    ) == [day, None, day, day, None]


def test_calendar_attributes_handle_date_skipped_by_time_zone(spark):
    df = create_small_df(
        spark, [(dt.date(2011, 12, 30),), (dt.date(2020, 1, 5),)], "day date"
    )
    assert collect_rows(
        df.withColumns(dates.calendar_attributes("day", dt.date(2020, 1, 1))).drop(
            "day"
        )
    ) == [
        ("2011-12", "2011Q4", 2011, 4, False, -2924),
        ("2020-01", "2020Q1", 2020, 6, True, 4),
    ]


@pytest.mark.parametrize(
    ("rule", "kind", "values", "failing"),
    [
        (
            rules.matches("code", "x", r"[A-Z]{3}\z"),
            "string",
            ["ABC", "ABC\n", "xABC", None],
            [False, True, True, True],
        ),
        (
            rules.one_of("known", "x", ["it's", "a\\b"]),
            "string",
            ["it's", "a\\b", "b"],
            [False, False, True],
        ),
        (
            rules.within("range", "x", 0, 30).or_null(),
            "double",
            [0.0, 30.0, 30.5, None],
            [False, False, True, False],
        ),
        (rules.positive("sign", "x"), "double", [1.0, 0.0, None], [False, True, True]),
        (
            rules.is_date("day", "x"),
            "string",
            ["2021-01-01", "soon", None],
            [False, True, True],
        ),
        (
            rules.Rule("even", ("x",), lambda x: x % 2 == 0),
            "int",
            [2, 3, None],
            [False, True, True],
        ),
    ],
)
def test_rules_flag_invalid_values(spark, rule, kind, values, failing):
    assert evaluate(spark, rule.fails(), values, kind) == failing


def test_rates_guard_against_invalid_denominators(spark):
    df = create_small_df(
        spark,
        [(5.0, 99.0), (5.0, 100.0), (300.0, 200.0), (5.0, 0.0), (None, 500.0)],
        "part double, whole double",
    )
    fatality_rate = Percentage("share", "part", "whole", min_whole=100, decimals=3)
    per_hundred = PerHead("rate", "part", scale=100, decimals=2, population="whole")
    assert collect_rows(df.select(fatality_rate.per_row(), per_hundred.per_row())) == [
        (None, 5 / 99 * 100),
        (5.0, 5.0),
        (100.0, 150.0),
        (None, None),
        (None, None),
    ]


def test_p_values_match_published_critical_values(spark):
    p_values_df = spark.range(1).select(
        tails.chi_square_p_value(lit(3.841459), lit(1)),
        tails.chi_square_p_value(lit(15.086272), lit(5)),
        tails.student_t_two_sided_p_value(lit(-2.228139), lit(10)),
        tails.student_t_two_sided_p_value(lit(1.959964), lit(10**12)),
        tails.student_t_two_sided_p_value(lit(0.0), lit(10)),
    )
    assert list(p_values_df.first()) == pytest.approx(
        [0.05, 0.01, 0.05, 0.05, 1.0], abs=5e-7
    )


def test_quoted_identifiers_and_literals_round_trip(spark):
    name, text = "a `b`.c", "it's \\ \n 100%"
    assert spark.sql(
        f"SELECT {literal(text)} AS {identifier(name)}"
    ).first().asDict() == {name: text}
