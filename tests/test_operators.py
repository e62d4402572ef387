import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fundmill.operators import calendar as calendar_module
from fundmill.operators.calendar import TradingCalendar
from fundmill.operators.joins import salted_join
from fundmill.operators.latest import latest_per_key
from fundmill.operators.ordering import salted_sort, with_position, with_previous
from fundmill.operators.screening import (
    flag_invalid_rows,
    validate_rows,
    union_rejected,
)
from fundmill.operators.unpacking import lists_have_equal_length, explode_lists
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def many_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 13)


@pytest.mark.parametrize("order", [["major"], ["major", "minor"]])
def test_latest_per_key_returns_entire_row_including_nulls(spark, order):
    rows = [("a", 1, 9, "old"), ("a", 2, 1, None), ("b", 3, 1, "only")]
    df = spark.createDataFrame(rows, "key string, major long, minor long, value string")
    assert_same_rows(
        latest_per_key(df, ["key"], order, F.count("*")), [(*rows[1], 2), (*rows[2], 1)]
    )


@pytest.mark.parametrize("size", [0, 3, 500])
def test_positions_are_consecutive_across_partitions(spark, many_partitions, size):
    values = random.Random(0).choices([None, *range(200)], k=size)
    numbered_df = with_position(
        spark.createDataFrame([(value,) for value in values], "value long"), ["value"]
    )
    assert collect_rows(numbered_df) == list(
        enumerate(sorted(values, key=lambda value: -1 if value is None else value), 1)
    )


def test_salted_sort_distributes_hot_key_across_partitions(spark, many_partitions):
    sorted_df = salted_sort(
        spark.range(3000, numPartitions=20).selectExpr(
            "IF(id % 3 = 0, 1500, id) AS key"
        ),
        ["key"],
    )
    keys, partitions = zip(
        *collect_rows(sorted_df.withColumn("partition", F.spark_partition_id()))
    )
    assert (
        list(keys) == sorted(keys) and max(map(partitions.count, set(partitions))) < 500
    )


def test_with_previous_handles_hot_key_spanning_partitions(spark, many_partitions):
    rng = random.Random(0)
    rows = [
        (rng.choice("hhhhhhabz"), step**3, rng.choice([None, 1, 2]))
        for step in range(400)
    ]
    previous_by_key, expected = {}, []
    for key, step, value in rows:
        expected.append((key, step, value, previous_by_key.get(key)))
        previous_by_key[key] = {"value": value}
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step long, value long"
    )
    assert_same_rows(with_previous(df, ["key"], "step", ["value"]), expected)


def test_salted_join_matches_unsalted_join(spark, many_partitions):
    left_df = spark.range(300).selectExpr(
        "array(0, 1, id, NULL)[int(id % 4)] AS key", "id % 7 AS a"
    )
    right_df = spark.range(200).selectExpr(
        "array(0, id, 2, NULL)[int(id % 4)] AS key", "id AS b"
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], rows_per_salt=10),
        left_df.join(right_df, "key"),
    )


def test_validation_preserves_all_rows_and_first_rejection_reason(spark):
    df = spark.createDataFrame([(1,), (20,), (300,), (None,)], "value long")
    valid_df, rejected_df = validate_rows(
        flag_invalid_rows(df, {"huge": F.col("value") > 100}),
        {"big": F.col("value") > 10},
    )
    assert_same_rows(valid_df, [(1,), (None,)])
    assert_same_rows(rejected_df, [(20, "big"), (300, "huge")])


def test_union_rejected_merges_different_schemas_without_data_loss(spark):
    rejected_df = union_rejected(
        spark.sql("SELECT 'F1.OF' AS code"), spark.sql("SELECT 7 AS code, -1D AS close")
    )
    assert_same_rows(rejected_df, [("F1.OF", None), ("7", -1.0)])


def test_only_non_null_equal_length_lists_are_exploded(spark):
    rows = [
        (1, ["a", "b"], [1, None]),
        (2, ["a", "b"], [1]),
        (3, None, None),
        (4, [], []),
    ]
    responses_df = spark.createDataFrame(
        rows, "id long, codes array<string>, values array<long>"
    )
    assert_same_rows(
        responses_df.where(~lists_have_equal_length(["codes", "values"])).select("id"),
        [(2,), (3,)],
    )
    exploded_df = explode_lists(
        responses_df.where(lists_have_equal_length(["codes", "values"])),
        ["id"],
        ["codes", "values"],
    )
    assert_same_rows(exploded_df, [(1, 1, "a", 1), (1, 2, "b", None)])


def test_calendar_counts_trading_days_inside_and_outside_its_range(spark):
    trading_days = [date(2025, 2, day) for day in (6, 7, 10, 12)]
    calendar = TradingCalendar(
        spark.createDataFrame([(day,) for day in trading_days], "dt date")
    )
    days = [
        date(1899, 1, 1),
        *(date(2025, 2, 4) + timedelta(n) for n in range(11)),
        date(2999, 1, 1),
    ]
    actual_df = spark.createDataFrame(
        [(day,) for day in [*days, None]], "dt date"
    ).select(
        calendar.days_through("dt"),
        calendar.is_open("dt"),
        calendar.day(calendar.days_before("dt")).alias("eve"),
    )
    expected = [
        (
            sum(trading_day <= day for trading_day in trading_days),
            day in trading_days,
            max(filter(day.__gt__, trading_days), default=None),
        )
        for day in days
    ]
    assert collect_rows(actual_df) == [*expected, (None, None, None)]


def test_oversized_calendar_raises(spark, monkeypatch):
    monkeypatch.setattr(calendar_module, "MAX_TRADING_DAYS", 5)
    with pytest.raises(ValueError, match="at most 5"):
        TradingCalendar(spark.range(6).selectExpr("date_from_unix_date(int(id)) AS dt"))
