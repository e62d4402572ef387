"""Queries that round-trip data through each output format."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmill.jobs.daily_bars import bar_store
from fundmill.jobs.outputs import Outputs
from fundmill.plans import funds, snapshots, units
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF
from fundmill.queries.funds import FUND_MASTER_FROM_EXPORT_SQL
from fundmill.schemas import BAR_KEY, PRIMARY_COLUMNS
from fundmill.sources import arrow_ipc, text_outputs
from fundmill.sources.landed import LandedTables
from fundmill.sources.stored import distinct_days
from fundmill.workspace import checkpoint, scratch_folder


def write_arrow_ipc(spark: SparkSession, folder: str) -> DataFrame:
    """Write the primary bars to sorted, compressed Arrow files with unsigned integers and read them back."""
    primary_bars = LandedTables(spark, folder).primary_bars.select(*PRIMARY_COLUMNS)
    path = arrow_ipc.write_arrow(
        primary_bars, scratch_folder(spark), "bars", BAR_KEY, from_storage=True
    )
    return arrow_ipc.read_arrow(spark, path)


WRITE_ARROW_IPC_SQL = "SELECT * EXCLUDE (row_id, landed_at) FROM primary_bars"


def write_daily_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bars of all quoted funds, including inactive ones, partitioned by date and read them back."""
    responses = LandedTables(spark, folder).snapshot_responses
    latest_quotes = checkpoint(
        snapshots.latest_answers(snapshots.explode_quotes(responses))
    )
    store = bar_store(Outputs(spark))
    store.replace_periods(
        snapshots.quotes_to_bars(latest_quotes).accepted, distinct_days(responses)
    )
    return store.read()


WRITE_DAILY_PARTITION_SQL = f"SELECT * FROM {sql.select_bars(sql.SNAPSHOT_QUOTES)}"


def write_master_csv(spark: SparkSession, folder: str, day: date = AS_OF) -> DataFrame:
    """Write the fund master to CSV and read it back, preserving whitespace and quote characters."""
    path = scratch_folder(spark)
    text_outputs.write_csv(
        funds.master_from_export(LandedTables(spark, folder).fund_export, day).accepted,
        path,
    )
    return text_outputs.read_csv(spark, path)


WRITE_MASTER_CSV_SQL = FUND_MASTER_FROM_EXPORT_SQL


def _round_trip_code_lists(df: DataFrame, list_column: str) -> DataFrame:
    path = scratch_folder(df.sparkSession)
    text_outputs.write_code_lists(df.withColumnRenamed(list_column, "list_name"), path)
    return text_outputs.read_code_lists(df.sparkSession, path).withColumnRenamed(
        "list_name", list_column
    )


def write_code_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write each sector's codes, including suffixes, as a sorted JSON array and read them back."""
    return _round_trip_code_lists(
        LandedTables(spark, folder).sector_members, "sector_id"
    )


WRITE_CODE_LIST_SQL = """
    SELECT sector_id, row_number() OVER (PARTITION BY sector_id ORDER BY code) AS position, code
    FROM sector_members GROUP BY sector_id, code"""


def write_failed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the codes of failed history requests as one JSON array per request kind with failures and read them back."""
    failed = units.split_by_status(
        LandedTables(spark, folder).series_responses
    ).rejected
    return _round_trip_code_lists(failed, "request_kind")


WRITE_FAILED_CODES_SQL = """
    SELECT request_kind, row_number() OVER (PARTITION BY request_kind ORDER BY code) AS position, code
    FROM series_responses WHERE error_code <> 0 GROUP BY request_kind, code"""
