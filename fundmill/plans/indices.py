"""Index closes: deduplication, filtering to tracked indices, and pivoting to a date-by-index matrix."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.funds import has_real_listing
from fundmill.functions.numbers import is_finite, nan_to_null
from fundmill.functions.statistics import relative_change
from fundmill.operators.latest import latest_per_key
from fundmill.operators.ordering import with_position
from fundmill.operators.returns import aligned_returns, with_mean_ranks
from fundmill.plans.funds import parse_feed_records, is_listed
from fundmill.plans.universe import NON_MONEY_FUNDS, member_records
from fundmill.workspace import checkpoint

QUOTE_KEY = ("index_code", "dt")


class CloseMatrix(NamedTuple):
    rows: DataFrame
    codes: DataFrame


def keyed_quotes(index_quotes: DataFrame) -> DataFrame:
    return index_quotes.where("index_code IS NOT NULL AND dt IS NOT NULL").select(
        *QUOTE_KEY, "row_id", "close"
    )


def current_quotes(index_quotes: DataFrame) -> DataFrame:
    """Return the latest quote per index and date, even if its close is missing. NaN is converted to null."""
    return latest_per_key(keyed_quotes(index_quotes), QUOTE_KEY, ["row_id"]).withColumn(
        "close", nan_to_null("close")
    )


def current_closes(index_quotes: DataFrame) -> DataFrame:
    """Return the current quotes with a finite close. A later quote with a missing close retracts the earlier one."""
    return current_quotes(index_quotes).where(is_finite("close")).drop("row_id")


def with_daily_returns(closes: DataFrame) -> DataFrame:
    """Add `previous_dt` and `daily_return` relative to the index's previous close, regardless of date gaps."""
    index_window = Window.partitionBy("index_code").orderBy("dt")
    return closes.withColumns(
        {
            "previous_dt": F.lag("dt").over(index_window),
            "daily_return": relative_change("close", F.lag("close").over(index_window)),
        }
    )


def tracked_closes_on(
    members: DataFrame, fund_feed: DataFrame, index_quotes: DataFrame, as_of: date
) -> DataFrame:
    """Return the quotes on `as_of` for the indices tracked by that day's listed non-money-market funds."""
    funds = member_records(members, fund_feed, NON_MONEY_FUNDS, as_of).where(
        is_listed(as_of)
    )
    tracked_indices = funds.selectExpr("tracking AS index_code").distinct()
    quotes = current_quotes(index_quotes.where(F.col("dt") == as_of))
    return quotes.join(tracked_indices, "index_code", "left_semi").drop("row_id")


def listings_by_index(members: DataFrame, fund_feed: DataFrame) -> DataFrame:
    """Count the funds `listed` per index and listing date, among all that were ever in the non-money-market sector."""
    funds = member_records(members, fund_feed, NON_MONEY_FUNDS, None)
    return (
        funds.where(has_real_listing("listdate") & F.isnotnull("tracking"))
        .groupBy(F.col("tracking").alias("index_code"), F.col("listdate").alias("dt"))
        .agg(F.count_distinct("code").alias("listed"))
    )


def tracked_history(listings: DataFrame, index_quotes: DataFrame) -> DataFrame:
    """Return all closes of the tracked indices, with a running total of the funds listed for each index."""
    closes = current_closes(index_quotes).join(listings, "index_code", "left_semi")
    timeline = closes.unionByName(listings, allowMissingColumns=True)
    running_total = F.sum("listed").over(Window.partitionBy("index_code").orderBy("dt"))
    with_counts = timeline.select(
        *QUOTE_KEY, "close", F.coalesce(running_total, F.lit(0)).alias("listed_funds")
    )
    return with_counts.where("close IS NOT NULL")


def close_matrix(index_quotes: DataFrame) -> CloseMatrix:
    """Return one row per date with an array of all index `closes`, and the `position` of each index in that array.

    This format is for presentation only, as row width grows with the number of indices. No computation uses it.
    """
    codes = with_position(
        keyed_quotes(index_quotes).select("index_code").distinct(), ["index_code"]
    )
    cells = F.sort_array(
        F.collect_list(
            F.struct(F.col("position").cast("int").alias("position"), "close")
        )
    )
    by_date = (
        current_quotes(index_quotes)
        .join(codes, "index_code")
        .groupBy("dt")
        .agg(cells.alias("cells"), F.count("close").alias("quoted"))
    )
    # Pad the gap before each cell with nulls. This is linear, whereas a lookup per column would be quadratic.
    closes_expr = f"""
        flatten(transform(cells, (cell, i) -> array_append(
            array_repeat(double(NULL), cell.position - coalesce(get(cells, i - 1).position, 0) - 1), cell.close)))
        || array_repeat(double(NULL), {codes.count()} - element_at(cells, -1).position)"""
    return CloseMatrix(
        by_date.selectExpr("dt", f"{closes_expr} AS closes", "quoted"), codes
    )


def pivot_selected_closes(index_quotes: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Pivot the closes of a small set of indices to one row per date and one column per index."""
    selected_quotes = current_quotes(
        index_quotes.where(F.col("index_code").isin(list(codes)))
    )
    return (
        selected_quotes.groupBy("dt")
        .pivot("index_code", list(codes))
        .agg(F.first("close"))
    )


def returns_against_benchmark(
    index_quotes: DataFrame, fund_feed: DataFrame
) -> DataFrame:
    """Align each index's returns and return ranks with those of the benchmark, the most widely tracked quoted index."""
    closes = checkpoint(current_closes(index_quotes))
    funds_by_index = parse_feed_records(fund_feed).groupBy(
        F.col("tracking").alias("index_code")
    )
    fund_counts = funds_by_index.agg(F.count_distinct("code").alias("funds")).join(
        closes.select("index_code").distinct(), "index_code", "left_semi"
    )
    most_tracked = fund_counts.orderBy(F.desc("funds"), "index_code").limit(1)
    # Both broadcasts are bounded: a single index code, then at most one close per date for that index.
    benchmark = closes.join(F.broadcast(most_tracked), "index_code", "left_semi").toDF(
        "benchmark_code", "dt", "y"
    )
    aligned = closes.withColumnRenamed("close", "x").join(F.broadcast(benchmark), "dt")
    returns = aligned_returns(
        aligned.where("index_code != benchmark_code"), ["index_code"]
    )
    return with_mean_ranks(returns, ["index_code"]).selectExpr(
        *QUOTE_KEY,
        "benchmark_code",
        "x_return AS index_return",
        "y_return AS benchmark_return",
        "x_rank AS index_rank",
        "y_rank AS benchmark_rank",
    )
