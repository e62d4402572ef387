"""Monthly momentum rotation backtest: rank funds into portfolios by past return, and hold them for one month.

Each month's portfolios use only data available at the end of the previous month. Funds that later matured or
stopped trading are included, so the result is free of look-ahead and survivorship bias.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import month_start
from fundmill.functions.text import fund_number
from fundmill.operators.calendar import TradingCalendar
from fundmill.plans.performance import adjusted_returns

LOOKBACK_MONTHS = 3
PORTFOLIOS = 5


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide with IEEE 754 semantics, giving infinity or NaN if the denominator has underflowed to 0."""
    return F.coalesce(F.try_divide(numerator, denominator), numerator * math.inf)


def month_end_values(primary_bars: DataFrame) -> DataFrame:
    """Return the last adjusted close per fund and `month` as `value`."""
    by_month = adjusted_returns(primary_bars).groupBy(
        "code", month_start("dt").alias("month")
    )
    return by_month.agg(F.max_by("adjusted_close", "dt").alias("value"))


def month_end_universe(
    active_history: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return the numeric codes of the funds that were active on the last trading day of each `month`."""
    month_end_rows = active_history.where(
        calendar.days_through("dt") == calendar.days_through(F.last_day("dt"))
    )
    return month_end_rows.select(
        fund_number("code").alias("code"), month_start("dt").alias("month")
    )


def portfolio_members(
    values: DataFrame,
    universe: DataFrame,
    lookback_months: int = LOOKBACK_MONTHS,
    num_portfolios: int = PORTFOLIOS,
) -> DataFrame:
    """Return the holdings for each `month` in `values`, with their `momentum`, `portfolio` and `fund_return`.

    Momentum is the previous month-end value divided by the value `lookback_months` before that. Portfolio 1 has the
    highest momentum, with ties broken by code. A fund with no value in its holding month gets a return of 0.
    """
    fund_window = Window.partitionBy("code").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    past_value, next_value = (
        F.first("value").over(fund_window.rangeBetween(offset, offset))
        for offset in (-lookback_months, 1)
    )
    candidates = (
        values.withColumns({"earlier": past_value, "later": next_value})
        .where("earlier IS NOT NULL")
        .join(universe, ["code", "month"], "left_semi")
        .select(
            F.add_months("month", 1).alias("month"),
            "code",
            _safe_divide(F.col("value"), F.col("earlier")).alias("momentum"),
            F.coalesce(
                _safe_divide(F.col("later"), F.col("value")) - 1, F.lit(0.0)
            ).alias("fund_return"),
        )
        .join(values.select("month").distinct(), "month", "left_semi")
    )
    # Each window partition has one row per fund number, so it is bounded at a million rows.
    month_window = Window.partitionBy("month")
    rank = F.row_number().over(month_window.orderBy(F.desc("momentum"), "code")) - 1
    ranked = candidates.withColumns(
        {"rank": rank, "candidates": F.count("*").over(month_window)}
    )
    portfolio = F.expr(
        f"CAST(1 + {num_portfolios}L * rank DIV candidates AS INT) AS portfolio"
    )
    return ranked.select("month", portfolio, "rank", "code", "momentum", "fund_return")


def portfolio_returns(members: DataFrame) -> DataFrame:
    """Compute each portfolio's equal-weighted monthly return and the `growth` of one unit invested at inception."""
    cumulative_window = Window.partitionBy("portfolio").orderBy("month")
    monthly_returns = members.groupBy("month", "portfolio").agg(
        F.count("*").alias("funds"), F.avg("fund_return").alias("mean_return")
    )
    return monthly_returns.withColumn(
        "growth", F.product(1 + F.col("mean_return")).over(cumulative_window)
    )
