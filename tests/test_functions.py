import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundmill.functions import dates, funds, numbers, statistics, text
from fundmill.functions.columns import first_matching_label, matching_labels
from tests.comparison import collect_rows

DAY = date(2025, 2, 21)


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*arguments, expected)` cases."""

    def assert_cases(function, *cases):
        *arguments, expected = zip(*cases)
        input_df = spark.createDataFrame(
            pa.table({f"c{i}": values for i, values in enumerate(arguments)})
        )
        assert [
            row[0] for row in collect_rows(input_df.select(function(*input_df.columns)))
        ] == list(expected)

    return assert_cases


def test_fund_number_requires_six_leading_ascii_digits(check):
    malformed = [
        "H30184.CSI",
        " 510050.SH",
        "51005.SH",
        "５１００５０.SH",
        "-12345",
        "",
        None,
    ]
    check(
        text.fund_number,
        ("510050.OF", 510050),
        ("000300.SH", 300),
        *((code, None) for code in malformed),
    )


def test_fixed_point_rounds_half_away_from_zero(check):
    check(
        numbers.fixed_point,
        (2.675, 26750),
        (1.001, 10010),
        (0.03125, 313),
        (-0.03125, -313),
        (429_496.7295, 2**32 - 1),
        (1_234_567_890.12, 12_345_678_901_200),
        (None, None),
        (math.nan, None),
        (math.inf, None),
    )


def test_fixed_point_is_exact_near_rounding_midpoints(check):
    midpoints = [0.5, 1.5, 2.5, 2**31 + 0.5, 2**51 + 0.5, 2.0**52, 2.0**53]
    midpoints += [
        integer + 0.5 for integer in random.Random(0).sample(range(10**9), 300)
    ]
    values = [
        math.nextafter(midpoint / 1e4, direction, steps=n)
        for midpoint in midpoints
        for direction in (0, math.inf)
        for n in range(3)
    ]
    check(
        numbers.fixed_point,
        *(
            (value, math.floor(Fraction(value * 1e4) + Fraction(1, 2)))
            for value in values
        ),
    )


def test_overflow_checks_apply_to_converted_value(check):
    valid = (429_496.7295, -0.00004, -0.0, math.nan)
    overflowing = (429_496.7296, -0.00005, math.inf, -math.inf)
    check(
        numbers.fixed_point_overflows,
        *((value, value in overflowing) for value in valid + overflowing),
    )
    check(
        lambda amount: numbers.fixed_point_overflows(amount, numbers.INT64_LIMIT),
        (9.2e14, False),
        (2**63 / 1e4, True),
    )
    check(
        numbers.whole_count_overflows,
        (-0.9, False),
        (-1.0, True),
        (2**32 - 0.5, False),
        (2.0**32, True),
    )


def test_whole_count_truncates_toward_zero(check):
    check(numbers.whole_count, (2.7, 2), (-0.9, 0), (math.nan, None))


def test_zero_if_idle_applies_only_when_volume_is_zero(check):
    check(
        numbers.zero_if_idle,
        (None, 0, 0.0),
        (1.5, 0, 0.0),
        (1.5, None, 1.5),
        (None, 10, None),
    )


def test_numeric_strings_are_parsed_strictly(check):
    malformed = ["NaN", "Infinity", "1d", "0x1p3", " 1", "1\n", "--", ".", "", "１"]
    check(
        text.decimal_number,
        ("-1.5", -1.5),
        (".5", 0.5),
        ("1.0E10", 1e10),
        *((value, None) for value in malformed),
    )
    check(
        lambda column: text.decimal_number(text.strip_thousands_separators(column)),
        (" 1,234.56 ", 1234.56),
        (", ", None),
    )


def test_date_strings_are_parsed_strictly(check):
    malformed = [
        "2025-02-30",
        "2025-2-21",
        "2025-02-21 00:00",
        "2025",
        "0000-01-01",
        "",
    ]
    check(text.iso_date, ("2025-02-21", DAY), *((value, None) for value in malformed))


def test_fees_are_scaled_before_rounding(check):
    check(
        funds.total_fees,
        (0.15, 0.05, 0.2),
        (0.12, 0.025, 0.14),
        (0.5, None, None),
        (math.nan, 0.1, None),
    )


def test_fund_type_labels_require_exact_match(check):
    check(
        funds.category,
        *funds.CATEGORIES.items(),
        ("被动指数型基金 ", None),
        ("国际(qdii)股票型基金", None),
    )
    check(
        funds.is_not_money_market,
        (funds.MONEY_MARKET_LABEL, False),
        ("other", True),
        (None, None),
    )


def test_listing_and_maturity_date_bounds_are_inclusive(check):
    check(
        lambda listing_date: funds.is_listed_by(listing_date, DAY),
        (DAY, True),
        (date(2025, 2, 22), False),
    )
    check(
        lambda maturity_date: funds.is_not_matured(maturity_date, DAY),
        (date(2025, 2, 20), False),
        (DAY, True),
        (None, True),
    )
    check(
        funds.has_real_listing,
        (date(1900, 12, 31), False),
        (date(1901, 1, 1), True),
        (None, None),
    )


def test_utc_hour_and_date_ignore_session_time_zone(check):
    timestamp = datetime(2025, 2, 21, 1, 10, tzinfo=UTC)
    check(dates.utc_hour, (timestamp, timestamp.replace(minute=0)))
    check(dates.utc_date, (timestamp, DAY))


def test_null_conditions_match_no_label(check):
    def build_conditions(column):
        return {"big": F.col(column) > 10, "positive": F.col(column) > 0}

    check(
        lambda column: first_matching_label(build_conditions(column)),
        (20, "big"),
        (5, "positive"),
        (None, None),
    )
    check(
        lambda column: matching_labels(build_conditions(column)),
        (20, ["big", "positive"]),
        (-5, []),
        (None, []),
    )


def test_mean_rank_averages_tied_ranks(spark):
    df = spark.createDataFrame(
        [("a", value) for value in (0.0, -0.0, 3.0, -1.0)], "pair string, x double"
    )
    assert sorted(
        row[0] for row in df.select(statistics.mean_rank("x", ["pair"])).collect()
    ) == [1, 2.5, 2.5, 4]


def test_pearson_is_null_for_constant_series(spark):
    df = spark.range(7).selectExpr(
        "double(id) AS x", "0.1D AS flat", "-2D * id AS inverse"
    )
    actual = df.agg(
        statistics.pearson("x", "flat"), statistics.pearson("x", "inverse")
    ).first()
    assert tuple(actual) == (None, pytest.approx(-1))


def test_sums_of_bigints_do_not_overflow(spark):
    assert spark.range(3).agg(numbers.exact_sum(F.lit(2**63 - 1))).first()[0] == 3 * (
        2**63 - 1
    )
