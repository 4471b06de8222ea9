"""Test column expressions against hand-computed values and Python reference results."""

import math
import sys
from datetime import date
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from stocktally.functions.arithmetic import (
    MONEY,
    finite,
    floor_at_zero,
    ratio,
    round_hundredths,
    sum_money,
)
from stocktally.functions.dates import parse_day
from stocktally.functions.labels import dollar_label, grouped_label, percent_label
from stocktally.functions.literals import array_literal
from stocktally.functions.student_t import critical_value, t_critical, tail_probability
from stocktally.functions.text import (
    WHITE_SPACE,
    parse_double,
    parse_integer,
    parse_money,
    strip,
)
from tests.awkward_data import INVALID_DATES
from tests.support import t_tail_by_quadrature


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression matches a dict of {input: expected} cases."""

    def assert_expression(expression, input_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {input_type}"
        )
        results = (row[0] for row in input_df.select(expression(col("x"))).collect())
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression


def test_division_by_zero_preserves_sign(check):
    cases = {
        (-3, 0): -math.inf,
        (3, 0): math.inf,
        (0, 0): None,
        (3, 4): 0.75,
        (None, 0): None,
        (1, None): None,
    }
    check(lambda pair: ratio(pair["a"], pair["b"]), "struct<a: long, b: long>", cases)


@pytest.mark.parametrize(
    "amounts",
    [
        ["9999999999999.99"] * 20_000,
        ["-9999999999999.99", "0.01", None] * 20_000,
        ["-0.01", "10485.76"],
        [None],
    ],
)
def test_sum_money_is_exact_when_cents_exceed_int64(spark, amounts):
    df = spark.createDataFrame([(amount,) for amount in amounts], "x string").select(
        col("x").cast(MONEY)
    )
    values = [Decimal(amount) for amount in amounts if amount]
    assert df.agg(sum_money("x")).first()[0] == (sum(values) if values else None)


def test_sum_money_returns_single_amount_unchanged(spark):
    amount = (
        (xxhash64("id") % 10**15).cast("decimal(15, 0)") * Decimal("0.01")
    ).cast(MONEY)
    sums = (
        spark.range(500_000)
        .select(amount.alias("x"))
        .groupBy("x")
        .agg(sum_money("x").alias("total"))
    )
    assert sums.filter("total <> x").isEmpty()


def test_array_literal_round_trips_doubles(spark):
    values = [0.1, 5e-324, -math.inf, math.inf, None, 1.7976931348623157e308]
    assert spark.range(1).select(array_literal(values, "double")).first()[0] == values


def test_finite_replaces_nan_and_infinity_with_null(check):
    check(
        finite,
        "double",
        {1.5: 1.5, math.inf: None, -math.inf: None, math.nan: None, None: None},
    )


def test_round_hundredths_rounds_half_to_even(check):
    check(
        round_hundredths,
        "double",
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, 2.675: 2.68, None: None},
    )


def test_floor_at_zero_preserves_null(check):
    check(floor_at_zero, "double", {-2.0: 0.0, 2.0: 2.0, None: None})


def test_dollar_labels(check):
    labels = {
        "0": "0.0",
        "-0.05": "-0.05",
        "999.5": "999.5",
        "999.99": "999.99",
        "1000": "1.00K",
        "1125": "1.12K",
        "1135": "1.14K",
        "999999": "1000.00K",
        "2500000": "2.50M",
        "12345678901234": "12345678.90M",
        "-12000000": "-12000000.0",
    }
    check(
        dollar_label,
        "decimal(25, 2)",
        {Decimal(amount): label for amount, label in labels.items()},
    )


def test_dollar_labels_round_like_python(check):
    midpoint_cases = {
        Decimal(amount): f"{amount / 1000:.2f}K" for amount in range(1005, 20_000, 10)
    }
    check(dollar_label, "decimal(25, 2)", midpoint_cases)


def test_percent_and_grouped_labels(check):
    check(percent_label, "double", {43.7: "43.70%", 0.0: "0.00%"})
    check(
        grouped_label,
        "double",
        {12345.6: "12,345.60", 0.004: "0.00", 1e9: "1,000,000,000.00"},
    )


def test_strip_removes_leading_and_trailing_unicode_whitespace(check):
    unchanged = "\N{ZERO WIDTH SPACE}a"
    check(
        strip,
        "string",
        {
            f"{WHITE_SPACE}a \tb{WHITE_SPACE}": "a \tb",
            " ": "",
            unchanged: unchanged,
            None: None,
        },
    )


def test_whitespace_matches_python_isspace_except_separator_controls():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_numeric_parsing_is_strict(check):
    invalid = dict.fromkeys(
        [
            "",
            " ",
            "1d",
            "NaN",
            "Infinity",
            "0x10",
            "1 2",
            "\t1",
            "1\n",
            "+",
            ".",
            "1,000",
            None,
        ]
    )
    check(
        parse_integer,
        "string",
        {" +007 ": 7, str(-(2**63)): -(2**63), str(2**63): None, "1.0": None} | invalid,
    )
    invalid_money = dict.fromkeys(["1.234", "1.", ".5", "1" * 14])
    check(parse_money, "string", {" -1.5": Decimal("-1.5")} | invalid_money | invalid)
    check(
        parse_double,
        "string",
        {" 162.5 ": 162.5, "5.": 5.0, "-.5e+2": -50.0, "750mL": None, "1e": None}
        | invalid,
    )


def test_parse_day_accepts_only_iso_formats(check):
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29 23:59": date(2024, 2, 29),
        "2024-02-29T23:59:59.9999999999Z": date(2024, 2, 29),
        "2023-12-31T16:00:00-08:00": date(2024, 1, 1),
        "2023-12-31T15:59:59-08:00": date(2023, 12, 31),
        "2024-03-01 05:29+05:30": date(2024, 2, 29),
        "2024-03-01 14:00+14:00": date(2024, 3, 1),
        "0001-01-01": date(1, 1, 1),
    }
    check(
        parse_day,
        "string",
        valid_cases | dict.fromkeys([*INVALID_DATES, "0000-01-01", None]),
    )


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [(1, 12.706205), (2, 4.302653), (10, 2.228139), (30, 2.042272), (1000, 1.962339)],
)
def test_critical_values_match_t_table(degrees, expected):
    assert critical_value(0.95, degrees) == pytest.approx(expected, abs=1e-6)


def test_critical_value_converges_to_normal_for_large_samples():
    assert critical_value(0.95, 1e12) == pytest.approx(
        NormalDist().inv_cdf(0.975), rel=1e-10
    )


@pytest.mark.parametrize("degrees", [3, 6.98, 380.5, 99_000, 101_000, 1e7])
@pytest.mark.parametrize("t", [0.01, -1.7, 2.1, 9, 30])
def test_tail_probability_matches_numerical_integration(t, degrees):
    assert tail_probability(t, degrees) == pytest.approx(
        t_tail_by_quadrature(t, degrees), rel=1e-7, abs=0
    )


@settings(deadline=None, derandomize=True)
@given(st.floats(-1e150, 1e150))
def test_tail_probability_matches_cauchy_for_one_degree_of_freedom(t):
    assert tail_probability(t, 1) == pytest.approx(
        2 * np.arctan2(1, abs(t)) / math.pi, rel=1e-12, abs=0
    )


def test_t_critical_rejects_out_of_range_confidence(spark):
    with pytest.raises(ValueError, match="confidence"):
        t_critical(95, lit(3))
