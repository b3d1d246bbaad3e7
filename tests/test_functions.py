"""Edge case tests for column expressions."""

from datetime import datetime

import pytest

from sunwake.functions.bins import WIND_CATEGORIES
from sunwake.functions.flares import flare_class_name, flare_severity
from sunwake.functions.numbers import (
    parse_decimal,
    finite_or_null,
    deterministic_uniform,
)
from sunwake.functions.times import (
    parse_log_timestamp,
    round_to_hour,
    timestamp_from_day_of_year,
)
from sunwake.operators.reshape import create_small_df
from sunwake.operators.rules import ATTRIBUTES


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input to its expected result."""

    def assert_results(expression, ddl, cases):
        rows = [value if isinstance(value, tuple) else (value,) for value in cases]
        results = (
            create_small_df(spark, rows, ddl).select(expression).toArrow().column(0)
        )
        assert dict(zip(cases, results.to_pylist(), strict=True)) == cases

    return assert_results


def test_round_to_hour_rounds_half_to_even(check):
    cases = {
        "2020-01-01 00:30": "2020-01-01 00:00",
        "2020-01-01 00:30:00.000001": "2020-01-01 01:00",
        "2020-01-01 01:29:59.999999": "2020-01-01 01:00",
        "2020-01-01 01:30": "2020-01-01 02:00",
        "2020-12-31 23:30": "2021-01-01 00:00",
        "1969-12-31 22:30": "1969-12-31 22:00",
        "2021-03-14 02:10": "2021-03-14 02:00",
    }
    timestamps = {
        datetime.fromisoformat(a): datetime.fromisoformat(b) for a, b in cases.items()
    }
    check(round_to_hour("ts"), "ts timestamp_ntz", {**timestamps, None: None})


def test_day_and_hour_roll_over_within_valid_timestamp_range(check):
    cases = {
        (2020, 366, 23): datetime(2020, 12, 31, 23),
        (2021, 400, 25): datetime(2022, 2, 5, 1),
        (2021, 0, -1): datetime(2020, 12, 30, 23),
        (1, 1, -1): None,
        (9999, 366, 0): None,
        (0, 400, 0): None,
        (2021, 2**31 - 1, 0): None,
        (2021, None, 0): None,
    }
    check(timestamp_from_day_of_year("y", "d", "h"), "y int, d int, h int", cases)


def test_log_timestamps_require_known_format_and_valid_date(check):
    valid = [
        "2020-02-29 07:05:00",
        "2020-02-29T07:05:00",
        " 2020-02-29 07:05 ",
        "2020/02/29 07:05",
    ]
    invalid = [
        "2021-02-29 07:05",
        "2020-02-29",
        "2020/02/29 07:05:00",
        "2020-02-29 24:00",
        "",
    ]
    cases = {
        **dict.fromkeys(valid, datetime(2020, 2, 29, 7, 5)),
        **dict.fromkeys(invalid),
    }
    check(parse_log_timestamp("text"), "text string", cases)


def test_parses_only_finite_decimal_numbers(check):
    invalid = dict.fromkeys(
        ["NaN", "inf", "4,5", "1d", "0x1p3", "1e999", "1 2", ".", "e5", ""]
    )
    cases = {"52.": 52, " 4.2E+04 ": 42_000, "-.5": -0.5, "+1": 1, **invalid}
    check(parse_decimal("text"), "text string", cases)
    check(
        finite_or_null("x"),
        "x double",
        {1.5: 1.5, float("nan"): None, float("-inf"): None},
    )


def test_flare_class_is_parsed_from_leading_ascii_letter(check):
    cases = {
        "A1.0": 1,
        "b2": 2,
        "calm": 3,
        "M": 4,
        "x9": 5,
        " C1": None,
        "М1": None,
        "": None,
    }
    check(flare_severity("text"), "text string", cases)
    check(
        flare_class_name("code"),
        "code int",
        {0: "No Flare", 4: "M", 6: None, None: None},
    )


def test_categories_and_mining_bins_differ_at_boundaries(check):
    speed = WIND_CATEGORIES["speed_category"]
    polarity = WIND_CATEGORIES["bz_polarity"]
    categories = {
        -1: "Slow",
        350: "Moderate",
        500: "Fast",
        1001: "Fast",
        None: "Unknown",
    }
    bins = {
        -1: None,
        0: "Slow",
        350: "Slow",
        500: "Moderate",
        1000: "Fast",
        1001: None,
        None: None,
    }
    check(speed.label(), "sw_speed double", categories)
    check(ATTRIBUTES["WindSpeed"].label(), "sw_speed double", bins)
    check(
        polarity.label(),
        "bz_gse double",
        {-2: "Neutral", 2: "Neutral", 2.1: "Northward"},
    )
    check(
        ATTRIBUTES["BZ_State"].label(), "bz_gse double", {-2: "Southward", 2: "Neutral"}
    )


def test_deterministic_draws_are_uniform_and_uncorrelated_across_salts(spark):
    df = spark.range(20_000).withColumns(
        {salt: deterministic_uniform(["id"], salt) for salt in "ab"}
    )
    minimum, maximum, mean, correlation = df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
