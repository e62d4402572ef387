"""Queries that return the rows retained by each filter and join in the fund and bar jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmill.functions import funds
from fundmill.plans import reconcile, snapshots, units, universe
from fundmill.plans.funds import parse_feed_records, has_invalid_maturity
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF
from fundmill.schemas import PRIMARY_COLUMNS
from fundmill.sources.landed import LandedTables


def require_value(spark: SparkSession, folder: str) -> DataFrame:
    """Drop single-day export rows with a missing close."""
    return LandedTables(spark, folder).day_export.dropna(subset="close")


REQUIRE_VALUE_SQL = "SELECT * FROM day_export WHERE NOT isnan(close)"


def listed_by(spark: SparkSession, folder: str, day: date = AS_OF) -> DataFrame:
    """Return records for funds listed on or before `day`, ignoring the time of day."""
    return LandedTables(spark, folder).fund_feed.where(
        funds.is_listed_by("listdate", day)
    )


LISTED_BY_SQL = f"SELECT * FROM fund_feed WHERE listdate::DATE <= {sql.DAY}"


def exclude_money_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return fund records with a type other than money market."""
    return LandedTables(spark, folder).fund_feed.where(
        funds.is_not_money_market("type")
    )


EXCLUDE_MONEY_MARKET_SQL = f"SELECT * FROM fund_feed WHERE {sql.NOT_MONEY_MARKET}"


def exclude_placeholder_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Drop fund records with a missing or placeholder listing date."""
    return LandedTables(spark, folder).fund_feed.where(
        funds.has_real_listing("listdate")
    )


EXCLUDE_PLACEHOLDER_DATES_SQL = "SELECT * FROM fund_feed WHERE year(listdate) > 1900"


def not_matured(spark: SparkSession, folder: str, day: date = AS_OF) -> DataFrame:
    """Return records for funds that are open-ended or mature on or after `day`."""
    records = parse_feed_records(LandedTables(spark, folder).fund_feed)
    unmatured_df = records.where(
        funds.is_not_matured("maturitydate", day) & ~has_invalid_maturity()
    )
    return unmatured_df.select("code", "name", "maturitydate")


NOT_MATURED_SQL = f"""
    SELECT code, name, maturitydate FROM {sql.FUND_RECORDS} WHERE maturity_text IS NULL OR maturitydate >= {sql.DAY}"""


def split_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Label each history response as `ok` (to be exploded) or `failed` (routed to the failed codes)."""
    succeeded, failed = units.split_by_status(
        LandedTables(spark, folder).series_responses
    )
    columns = ("response_id", "code", "request_kind", "error_code")
    return succeeded.selectExpr(*columns, "'ok' AS status").unionByName(
        failed.selectExpr(*columns, "reason AS status")
    )


SPLIT_BY_STATUS_SQL = """
    SELECT response_id, code, request_kind, error_code, if(error_code = 0, 'ok', 'failed') AS status
    FROM series_responses"""


def require_batch_ok(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw quotes for dates with no failed responses."""
    responses = LandedTables(spark, folder).snapshot_responses
    failed_dates = responses.where("error_code != 0").select("dt").distinct()
    return snapshots.explode_quotes(responses.join(failed_dates, "dt", "left_anti"))


REQUIRE_BATCH_OK_SQL = f"SELECT * FROM {sql.SNAPSHOT_QUOTES} WHERE {sql.NOT_BLOCKED}"


def restrict_to_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw quotes for funds that were active on the quote date."""
    tables = LandedTables(spark, folder)
    active_funds = universe.active_by_list_date(tables.sector_members, tables.fund_feed)
    return snapshots.active_quotes(tables.snapshot_responses, active_funds)


RESTRICT_TO_UNIVERSE_SQL = f"SELECT * FROM {sql.SNAPSHOT_QUOTES} SEMI JOIN {sql.ACTIVE_BY_DAY} USING (dt, code)"


def reconcile_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join primary bars to landed vendor rows on code, date and close."""
    tables = LandedTables(spark, folder)
    return reconcile.join_supplement_on_close(
        tables.primary_bars, reconcile.supplement_rows(tables.vendor_bars).accepted
    )


RECONCILE_JOIN_SQL = f"""
    SELECT {", ".join(PRIMARY_COLUMNS)}, turnover, netvalue
    FROM primary_bars JOIN {sql.VENDOR_SUPPLEMENT} USING (code, dt, close)"""
