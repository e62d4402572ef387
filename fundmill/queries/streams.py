"""Queries that replay landed tables through a streaming job and return the final contents of its sink."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.functions.text import parse_delivery_number
from fundmill.jobs.outputs import Outputs
from fundmill.queries import sql
from fundmill.sources.landed import LandedTables
from fundmill.streaming import bars
from fundmill.streaming.export_files import export_files_stream
from fundmill.streaming.index_returns import index_returns_stream
from fundmill.streaming.reconcile import reconcile_stream
from fundmill.streaming.replay import replay_files, replay_rows
from fundmill.streaming.request_failures import request_failures_stream


def stream_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Update the daily bars of active funds as late and corrected quote responses arrive."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    input_path = outputs.path("inbox")
    return replay_rows(
        bars.daily_bars_stream(input_path, tables, outputs),
        {input_path: tables.snapshot_responses},
    )


STREAM_DAILY_BARS_SQL = f"SELECT * FROM {sql.SNAPSHOT_BARS}"


def stream_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the fixed-point close, turnover and NAV rows from each incoming GBK file exactly once."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    input_path = outputs.path("inbox")
    df = replay_files(
        export_files_stream(input_path, outputs),
        input_path,
        tables.supplement_files,
        "csv",
    )
    return df.withColumn("file", parse_delivery_number("file")).withColumnRenamed(
        "file", "file_id"
    )


def stream_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Join the vendor and primary streams on code, date and close, regardless of which side arrives first."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    feeds = {
        outputs.path("inbox/vendor"): tables.vendor_bars,
        outputs.path("inbox/primary"): tables.primary_bars,
    }
    return replay_rows(reconcile_stream(*feeds, outputs), feeds)


STREAM_RECONCILE_SQL = f"""
    SELECT p.row_id AS primary_row_id, v.row_id AS vendor_row_id, code, dt, close, volume,
           CASE WHEN volume = 0 THEN 0 ELSE turnover END AS turnover, netvalue
    FROM primary_bars p JOIN {sql.VENDOR_SUPPLEMENT} v USING (code, dt, close)
    WHERE abs(epoch_us(p.landed_at) - epoch_us(v.landed_at)) <= 1440 * 3600000000"""


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Track each fund's latest close and latest NAV as export rows arrive out of order."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    input_path = outputs.path("inbox")
    return replay_rows(
        bars.latest_quotes_stream(input_path, outputs), {input_path: tables.vendor_bars}
    )


STREAM_LATEST_QUOTES_SQL = f"""
    SELECT code, max(dt) FILTER ({sql.positive("v.close")}) AS close_dt,
           last(v.close ORDER BY dt, row_id) FILTER ({sql.positive("v.close")}) AS close,
           max(dt) FILTER ({sql.positive("v.netvalue")}) AS nav_dt,
           last(v.netvalue ORDER BY dt, row_id) FILTER ({sql.positive("v.netvalue")}) AS netvalue,
           count(*) AS rows_seen
    FROM {sql.VENDOR_ROWS} v GROUP BY code"""


def stream_index_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily index returns as late quotes, corrections and retractions arrive."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    input_path = outputs.path("inbox")
    return replay_rows(
        index_returns_stream(input_path, outputs), {input_path: tables.index_quotes}
    )


STREAM_INDEX_RETURNS_SQL = f"""
    SELECT *, lag(dt) OVER w AS previous_dt, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS daily_return
    FROM {sql.CLOSES} WINDOW w AS (PARTITION BY index_code ORDER BY dt)"""


def stream_market_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily market totals without double-counting duplicate or corrected bars."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    input_path = outputs.path("inbox")
    return replay_rows(
        bars.market_totals_stream(input_path, outputs),
        {input_path: tables.primary_bars},
    )


STREAM_MARKET_TOTALS_SQL = f"""
    SELECT dt, count(*) AS funds, count(*) FILTER (volume > 0) AS traded, count(*) FILTER (close > preclose) AS risers,
           count(*) FILTER (close < preclose) AS fallers, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount
    FROM {sql.PRIMARY_BARS} GROUP BY dt"""


def stream_request_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate history request failure metrics by hour and request kind."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    input_path = outputs.path("inbox")
    return replay_rows(
        request_failures_stream(input_path, outputs),
        {input_path: tables.series_responses},
    )


STREAM_REQUEST_FAILURES_SQL = """
    SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, request_kind, count(*) AS responses,
           count(*) FILTER (error_code <> 0) AS failures, count(DISTINCT code) FILTER (error_code <> 0) AS failed_codes,
           failures / responses AS failure_rate
    FROM series_responses GROUP BY 1, 2"""
