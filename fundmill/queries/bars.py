"""Queries that build and maintain daily bars."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.text import parse_delivery_number, fund_number
from fundmill.jobs import bar_files, bar_stores
from fundmill.jobs.daily_bars import (
    BlockedDayError,
    backfill_daily_bars,
    bar_store,
    build_daily_bars,
)
from fundmill.jobs.outputs import Outputs
from fundmill.plans import bars, snapshots
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF, split_by_landing_time
from fundmill.schemas import HISTORY_NUMBERS, PRIMARY_COLUMNS
from fundmill.sources.landed import LandedTables
from fundmill.sources.landing import land_files, land_history_export

logger = logging.getLogger(__name__)


def history_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the vendor's CSV price history to fixed-point bars and write them to compressed Arrow files."""
    outputs = Outputs(spark)
    export = land_history_export(
        LandedTables(spark, folder).vendor_bars, outputs.path("inbox")
    )
    return bar_files.build_history_bars(export, outputs)


HISTORY_BARS_SQL = f"SELECT * FROM {sql.HISTORY_BARS}"


def scan_csv_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the vendor's 13-column CSV files into typed, unscaled rows; footer rows have a null `code`."""
    outputs = Outputs(spark)
    export = land_files(
        LandedTables(spark, folder).history_files, outputs.path("inbox"), "csv"
    )
    return bar_files.load_history_lines(export, outputs).select(
        parse_delivery_number("file").alias("file_id"),
        F.when(F.isnotnull(fund_number("code")), F.col("code")).alias("code"),
        "dt",
        *HISTORY_NUMBERS,
    )


def scan_arrow_ipc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the primary feed's Arrow archive into one DataFrame, skipping corrupt files."""
    outputs = Outputs(spark)
    archive = land_files(
        LandedTables(spark, folder).arrow_files, outputs.path("inbox"), "arrow"
    )
    records = bar_files.load_archive(archive, outputs)
    return records.select(
        parse_delivery_number("file").alias("file_id"), "position", *PRIMARY_COLUMNS
    )


def consolidate_bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge archived and landed primary bars into a history partitioned by year, deduplicated by fund and date."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    archive = land_files(tables.arrow_files, outputs.path("inbox"), "arrow")
    return bar_stores.consolidate_history(archive, tables.primary_bars, outputs)


def unpack_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid columnar quote responses into raw quote rows and quarantine rejected responses."""
    responses = LandedTables(spark, folder).snapshot_responses
    Outputs(spark).set_aside(
        "snapshot_responses", snapshots.validate_responses(responses).rejected
    )
    return snapshots.explode_quotes(responses)


UNPACK_SNAPSHOT_SQL = f"SELECT * FROM {sql.SNAPSHOT_QUOTES}"


def snapshot_batch_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each date's batch of quote responses can be published."""
    return snapshots.check_batch_publishable(
        LandedTables(spark, folder).snapshot_responses
    )


SNAPSHOT_BATCH_GATE_SQL = f"""
    SELECT dt, count(*) AS responses, count(*) FILTER (error_code <> 0) AS failed,
           count(*) FILTER (error_code = 0 AND NOT {sql.SNAPSHOT_LENGTHS_MATCH}) AS uneven,
           coalesce(len(list_distinct(flatten(list(codes) FILTER (error_code <> 0)))), 0) AS failed_codes,
           arg_min(error_code, response_id) FILTER (error_code <> 0) AS first_error, failed = 0 AS publishable
    FROM snapshot_responses GROUP BY dt"""


def daily_bars(spark: SparkSession, folder: str, day: date = AS_OF) -> DataFrame:
    """Build one day's fixed-point bars for active funds; write no bars if any response for that day failed."""
    outputs = Outputs(spark)
    try:
        return build_daily_bars(LandedTables(spark, folder), day, outputs)
    except BlockedDayError as error:
        logger.error("No bars were stored for %s", error)
        return bar_store(outputs).read_periods([day])


DAILY_BARS_SQL = (
    f"SELECT * FROM {sql.SNAPSHOT_BARS} WHERE dt = {sql.DAY} AND {sql.NOT_BLOCKED}"
)


def daily_bars_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill bars for active funds on all unblocked landed dates in one restartable run."""
    return backfill_daily_bars(LandedTables(spark, folder), Outputs(spark))


DAILY_BARS_BACKFILL_SQL = f"SELECT * FROM {sql.SNAPSHOT_BARS} WHERE {sql.NOT_BLOCKED}"


def refresh_touched_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply late-arriving and corrected primary bars to a date-partitioned store and report changes per date."""
    initial_load, incremental_load = split_by_landing_time(
        LandedTables(spark, folder).primary_bars
    )
    outputs = Outputs(spark)
    bar_stores.refresh_primary_store(initial_load, outputs)
    return bar_stores.build_refresh_report(
        bar_stores.refresh_primary_store(incremental_load, outputs), outputs
    )


REFRESH_TOUCHED_DATES_SQL = f"""
    SELECT dt, count(old_id) AS bars_before, count(*) AS bars_after, count(*) FILTER (old_id <> new_id) AS replaced,
           bool_or(touched) AS rewritten, max(new_id) AS last_row_id
    FROM (SELECT dt, max(row_id) FILTER ({sql.IN_FIRST_LOAD}) AS old_id, max(row_id) AS new_id,
                 bool_or(NOT {sql.IN_FIRST_LOAD}) AS touched
          FROM {sql.PRIMARY_ROWS} GROUP BY code, dt)
    GROUP BY dt"""


def upsert_vendor_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally upsert overlapping and corrected vendor exports, keeping one row per fund and date."""
    initial_load, incremental_load = split_by_landing_time(
        LandedTables(spark, folder).vendor_bars
    )
    outputs = Outputs(spark)
    bar_stores.upsert_vendor_bars(initial_load, outputs)
    return bar_stores.upsert_vendor_bars(incremental_load, outputs)


UPSERT_VENDOR_BARS_SQL = f"""
    SELECT code, dt, row_id, {sql.select_list(sql.known, bars.STORED_VENDOR_VALUES)}, count(*) OVER w AS deliveries
    FROM {sql.VENDOR_ROWS} WINDOW w AS (PARTITION BY code, dt) QUALIFY row_id = max(row_id) OVER w"""


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate primary bars by fund and calendar month."""
    return bars.monthly_bars(LandedTables(spark, folder).primary_bars)


MONTHLY_BARS_SQL = f"""
    SELECT code, date_trunc('month', dt)::DATE AS month, arg_min(open, dt) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, dt) AS close, coalesce(sum(volume), 0)::DECIMAL(38, 0) AS volume,
           coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount, count(*) AS bars,
           count(*) FILTER (volume > 0) AS traded_days
    FROM {sql.PRIMARY_BARS} GROUP BY 1, 2"""
