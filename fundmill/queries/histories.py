"""Queries that build, gap-fill and export full bar histories."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.jobs import extracts
from fundmill.jobs.day_files import publish_day_files
from fundmill.jobs.histories import build_history, splice_history
from fundmill.jobs.outputs import Outputs
from fundmill.operators.calendar import TradingCalendar
from fundmill.plans import histories
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF, QUARTER, THEME
from fundmill.schemas import PRICES
from fundmill.sources.landed import LandedTables
from fundmill.sources.landing import land_files, land_history_export
from fundmill.workspace import run_concurrently


def gap_free_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one bar per fund and trading day, filling primary feed gaps with vendor bars or the last close."""
    tables = LandedTables(spark, folder)
    return histories.fill_bar_gaps(
        tables.primary_bars, tables.vendor_bars, TradingCalendar(tables.trading_days)
    )


GAP_FREE_BARS_SQL = f"""
    WITH usable AS (
        SELECT * FROM (SELECT *, 'primary' AS source FROM {sql.PRIMARY_BARS} UNION ALL BY NAME
                       SELECT *, 'vendor' AS source FROM {sql.latest(sql.NUMBERED_HISTORY_BARS, "code, dt")})
        WHERE close > 0 AND dt IN (SELECT dt FROM trading_days)
        QUALIFY source = min(source) OVER (PARTITION BY code, dt)
    ), days AS (
        SELECT DISTINCT code, dt FROM (SELECT code, min(dt) AS since, max(dt) AS until FROM usable GROUP BY code)
        JOIN trading_days ON dt BETWEEN since AND until
    )
    SELECT d.code, d.dt, {sql.select_list("if(b.dt = d.dt, b.{}, b.close)".format, histories.OHLC_COLUMNS)},
           {sql.select_list("if(b.dt = d.dt, b.{}, 0)".format, ("volume", "amount"))},
           if(b.dt = d.dt, b.source, 'carried') AS source, b.dt AS price_dt
    FROM days d ASOF JOIN usable b ON b.code = d.code AND b.dt <= d.dt"""


def history_build_run(spark: SparkSession, folder: str, day: date = AS_OF) -> DataFrame:
    """Build the bar history of listed funds by converting both feeds to Arrow files and joining them."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    export, archive = run_concurrently(
        spark,
        lambda: land_history_export(tables.vendor_bars, outputs.path("inbox/vendor")),
        lambda: land_files(tables.arrow_files, outputs.path("inbox/archive"), "arrow"),
    )
    return build_history(export, archive, tables, day, outputs)


def splice_bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the reconciled history with daily API bars, including turnover and units outstanding for both."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    return splice_history(
        land_files(tables.supplement_files, outputs.path("inbox"), "csv"),
        tables,
        outputs,
    )


def extract_bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """Extract bars from one stored Arrow history for a day, a sector's quarter, and the fund with the most bars."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    history, sector_funds = run_concurrently(
        spark,
        lambda: extracts.store_primary_history(tables.primary_bars, outputs),
        lambda: extracts.get_sector_funds(tables.sector_members, THEME, QUARTER[-1]),
    )

    def run_extract(
        request: str, *dates: date, funds: list[int] | None = None
    ) -> DataFrame:
        bars = extracts.extract_bars(history, outputs, request, *dates, funds=funds)
        return bars.select(F.lit(request).alias("request"), "*")

    results = run_concurrently(
        spark,
        lambda: run_extract("day", AS_OF, AS_OF),
        lambda: run_extract("sector", *QUARTER, funds=sector_funds),
        lambda: run_extract(
            "fund", funds=extracts.top_funds_by_bar_count(spark, history)
        ),
    )
    return reduce(DataFrame.unionByName, results)


_NARROW_INTEGER_COLUMNS = ", ".join(("code", *PRICES, "trades_count"))

EXTRACT_BAR_HISTORY_SQL = f"""
    WITH stored AS (
        SELECT * EXCLUDE (row_id, landed_at) FROM {sql.PRIMARY_BARS}
        WHERE least({_NARROW_INTEGER_COLUMNS}, volume, amount) >= 0 AND greatest({_NARROW_INTEGER_COLUMNS}) <= 4294967295
    )
    SELECT 'day' AS request, * FROM stored WHERE dt = {sql.DAY}
    UNION ALL
    SELECT 'sector', * FROM stored
    WHERE dt BETWEEN '{QUARTER[0]}' AND '{QUARTER[1]}'
      AND code IN (SELECT {sql.NUMBER} FROM sector_members WHERE sector_id = '{THEME}' AND dt = '{QUARTER[1]}')
    UNION ALL
    SELECT 'fund', * FROM stored
    WHERE code = (SELECT code FROM stored GROUP BY code ORDER BY count(*) DESC, code LIMIT 1)"""


def publish_daily_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and summarize daily Arrow bar files with unsigned types, flagging days blocked by a failed response."""
    return publish_day_files(LandedTables(spark, folder), Outputs(spark))


PUBLISH_DAILY_BAR_FILES_SQL = f"""
    SELECT dt, if(blocked, 'blocked', 'published') AS status,
           if(blocked, NULL, year(dt) || '/etf1d_' || dt || '.ipc') AS path,
           count(code) AS bars, min(code) AS first_code, max(code) AS last_code,
           coalesce(sum(close), 0)::BIGINT AS close_sum, coalesce(sum(netvalue), 0)::BIGINT AS netvalue_sum,
           coalesce(sum(volume), 0)::DECIMAL(38, 0) AS volume_sum,
           coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount_sum
    FROM (SELECT dt, bool_or(error_code <> 0) AS blocked FROM snapshot_responses GROUP BY dt)
    LEFT JOIN (SELECT * FROM {sql.SNAPSHOT_BARS} WHERE {sql.NOT_BLOCKED}) USING (dt)
    GROUP BY dt, blocked"""
