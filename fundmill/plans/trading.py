"""Fund trading metrics: liquidity, zero-volume periods and premium to net asset value (NAV).

Per-fund windows run over current bars, so each partition has at most one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.columns import map_columns
from fundmill.functions.dates import month_start
from fundmill.functions.numbers import (
    exact_sum,
    finite_or_null,
    is_positive,
    zero_if_idle,
    zero_if_missing,
)
from fundmill.functions.statistics import relative_change
from fundmill.plans.bars import (
    current_primary_bars,
    current_vendor_bars,
    keyed_vendor_rows,
)
from fundmill.schemas import BAR_KEY

# Approximate quantiles have a relative rank error of at most 1/2,000.
QUANTILE_ACCURACY = 2_000

# 2^15 HyperLogLog buckets give distinct counts a standard error of 0.6 percent.
SKETCH_BITS = 15


def rolling_liquidity(vendor_bars: DataFrame, window_size: int) -> DataFrame:
    """Compute mean traded amount, mean turnover and zero-volume days over each fund's last `window_size` bars."""
    rolling_window = (
        Window.partitionBy("code").orderBy("dt").rowsBetween(1 - window_size, 0)
    )
    activity_cols = map_columns(
        lambda name: zero_if_missing(finite_or_null(name)), ("volume", "amount")
    )
    return (
        current_vendor_bars(vendor_bars)
        .withColumns(activity_cols)
        .select(
            *BAR_KEY,
            F.count("*").over(rolling_window).alias("bars"),
            F.avg("amount").over(rolling_window).alias("mean_amount"),
            F.avg(zero_if_idle(finite_or_null("turnover"), "volume"))
            .over(rolling_window)
            .alias("mean_turnover"),
            F.count_if(F.col("volume") == 0).over(rolling_window).alias("idle_days"),
        )
    )


def top_traded(primary_bars: DataFrame, top_n: int) -> DataFrame:
    """Return each day's `top_n` funds by traded amount and their share of the daily total.

    Spark keeps only each task's top rows per day before the window's shuffle.
    """
    traded = (
        current_primary_bars(primary_bars)
        .select(*BAR_KEY, "amount")
        .where("amount > 0")
    )
    totals = traded.groupBy("dt").agg(exact_sum("amount").cast("double").alias("total"))
    position = F.row_number().over(
        Window.partitionBy("dt").orderBy(F.desc("amount"), "code")
    )
    top_funds = traded.withColumn("position", position).where(
        F.col("position") <= top_n
    )
    return top_funds.join(totals, "dt").selectExpr(
        "dt", "position", "code", "amount", "amount / total AS market_share"
    )


def market_totals(current_bars: DataFrame) -> DataFrame:
    """Return daily counts of total, traded, advancing and declining funds, and the exact total traded amount."""
    return current_bars.groupBy("dt").agg(
        F.expr("count(*) AS funds"),
        F.expr("count_if(volume > 0) AS traded"),
        F.expr("count_if(close > preclose) AS risers"),
        F.expr("count_if(close < preclose) AS fallers"),
        exact_sum("amount").alias("amount"),
    )


def idle_spells(primary_bars: DataFrame) -> DataFrame:
    """Find runs of consecutive bars without trades by grouping on the date trading resumed."""
    descending_window = (
        Window.partitionBy("code")
        .orderBy(F.desc("dt"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        current_primary_bars(primary_bars)
        .withColumn(
            "resumed_dt",
            F.min(F.expr("IF(volume != 0, dt, NULL)")).over(descending_window),
        )
        .where("coalesce(volume, 0) = 0")
        .groupBy("code", "resumed_dt")
        .agg(
            F.expr("min(dt) AS first_dt"),
            F.expr("max(dt) AS last_dt"),
            F.expr("count(*) AS idle_bars"),
        )
        .select("code", "first_dt", "last_dt", "idle_bars", "resumed_dt")
    )


def premium_to_nav(vendor_bars: DataFrame) -> DataFrame:
    """Compute each close's premium over the fund's forward-filled NAV. Discounts are negative."""
    expanding_window = (
        Window.partitionBy("code")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    nav = F.last(
        F.when(is_positive("netvalue"), F.struct("dt", "netvalue")), ignorenulls=True
    ).over(expanding_window)
    return (
        current_vendor_bars(vendor_bars)
        .withColumn("nav", nav)
        .where(is_positive("close"))
        .selectExpr(*BAR_KEY, "close", "nav.dt AS nav_dt", "nav.netvalue")
        .withColumn("premium", relative_change("close", "netvalue"))
    )


def premium_quantiles(vendor_bars: DataFrame) -> DataFrame:
    """Estimate the monthly 5th, 50th and 95th percentiles of same-day premiums using mergeable sketches."""
    quantiles = F.percentile_approx(
        relative_change("close", "netvalue"), [0.05, 0.5, 0.95], QUANTILE_ACCURACY
    )
    return (
        current_vendor_bars(vendor_bars)
        .where(is_positive("close") & is_positive("netvalue"))
        .groupBy(month_start("dt").alias("month"))
        .agg(F.expr("count(*) AS observations"), quantiles.alias("quantiles"))
        .selectExpr(
            "month",
            "observations",
            "quantiles[0] AS p05",
            "quantiles[1] AS p50",
            "quantiles[2] AS p95",
        )
    )


def traded_fund_counts(vendor_bars: DataFrame) -> DataFrame:
    """Estimate the number of distinct funds traded per month, per year and overall.

    HyperLogLog sketches ignore duplicates, so the raw rows are read once and only one sketch per month is shuffled.
    """
    monthly_sketches = (
        keyed_vendor_rows(vendor_bars)
        .where(is_positive("volume"))
        .groupBy(month_start("dt").alias("month"))
        .agg(
            F.expr("count(*) AS export_rows"),
            F.hll_sketch_agg("code", SKETCH_BITS).alias("sketch"),
        )
    )
    periods = F.expr(
        "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    )
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.expr("sum(export_rows) AS export_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS funds"),
        )
    )
