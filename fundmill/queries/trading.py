"""Queries on fund trading activity."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.plans import trading
from fundmill.queries import sql
from fundmill.sources.landed import LandedTables


def rolling_liquidity(
    spark: SparkSession, folder: str, window_size: int = 20
) -> DataFrame:
    """Compute each fund's mean traded amount, mean turnover and zero-volume day count over a rolling window of bars."""
    return trading.rolling_liquidity(
        LandedTables(spark, folder).vendor_bars, window_size
    )


ROLLING_LIQUIDITY_SQL = f"""
    SELECT code, dt, count(*) OVER w AS bars, avg(coalesce({sql.finite("amount")}, 0)) OVER w AS mean_amount,
           avg(CASE WHEN idle THEN 0 ELSE {sql.finite("turnover")} END) OVER w AS mean_turnover,
           count(*) FILTER (idle) OVER w AS idle_days
    FROM (SELECT *, coalesce({sql.finite("volume")}, 0) = 0 AS idle FROM {sql.VENDOR_BARS})
    WINDOW w AS (PARTITION BY code ORDER BY dt ROWS 19 PRECEDING)"""


def top_traded_funds(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Return each day's top funds by traded amount, with their share of the daily total."""
    return trading.top_traded(LandedTables(spark, folder).primary_bars, top_n)


TOP_TRADED_FUNDS_SQL = f"""
    SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY amount DESC, code)::INT AS position, code, amount,
           amount / sum(amount) OVER (PARTITION BY dt) AS market_share
    FROM {sql.PRIMARY_BARS} WHERE amount > 0 QUALIFY position <= 10"""


def idle_spells(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches in which a fund did not trade at all, such as suspensions."""
    return trading.idle_spells(LandedTables(spark, folder).primary_bars)


IDLE_SPELLS_SQL = f"""
    SELECT code, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS idle_bars, last(next_dt ORDER BY dt) AS resumed_dt
    FROM (SELECT *, count(*) FILTER (volume <> 0) OVER w AS run, lead(dt) OVER w AS next_dt
          FROM {sql.PRIMARY_BARS} WINDOW w AS (PARTITION BY code ORDER BY dt))
    WHERE coalesce(volume, 0) = 0 GROUP BY code, run"""


def premium_to_nav(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's daily premium or discount to its latest known net asset value."""
    return trading.premium_to_nav(LandedTables(spark, folder).vendor_bars)


PREMIUM_TO_NAV_SQL = f"""
    WITH bars AS {sql.VENDOR_BARS}
    SELECT b.code, b.dt, b.close, n.dt AS nav_dt, n.netvalue, (b.close - n.netvalue) / n.netvalue AS premium
    FROM bars b
    ASOF LEFT JOIN (SELECT * FROM bars WHERE {sql.positive("netvalue")}) n ON n.code = b.code AND b.dt >= n.dt
    WHERE {sql.positive("b.close")}"""


def approx_premium_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly quantiles of the premium to NAV, used to set alert thresholds."""
    return trading.premium_quantiles(LandedTables(spark, folder).vendor_bars)


def approx_traded_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of traded funds by month, by year and overall."""
    return trading.traded_fund_counts(LandedTables(spark, folder).vendor_bars)
