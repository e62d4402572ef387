"""Queries that expose each output's sort order as a `position` column."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.operators.ordering import with_position
from fundmill.plans import bars, funds, similarity, universe
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF
from fundmill.queries.funds import (
    FUND_MASTER_FROM_EXPORT_SQL,
    FUND_MASTER_FROM_FEED_SQL,
)
from fundmill.schemas import BAR_KEY
from fundmill.sources.landed import LandedTables


def sort_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Order the current primary bars by fund, then date."""
    return with_position(
        bars.current_primary_bars(LandedTables(spark, folder).primary_bars).drop(
            "row_id"
        ),
        BAR_KEY,
    )


SORT_PANEL_SQL = f"""
    SELECT row_number() OVER (ORDER BY code, dt) AS position, * EXCLUDE (row_id, landed_at) FROM {sql.PRIMARY_BARS}"""


def sort_master_by_tracking(
    spark: SparkSession, folder: str, day: date = AS_OF
) -> DataFrame:
    """Build the fund master from the export, ordered by index, fees and listing date, without writing files."""
    return funds.master_from_export(
        LandedTables(spark, folder).fund_export, day
    ).accepted


SORT_MASTER_BY_TRACKING_SQL = FUND_MASTER_FROM_EXPORT_SQL


def sort_master_by_listing(
    spark: SparkSession, folder: str, day: date = AS_OF
) -> DataFrame:
    """Build the fund master from API records, ordered by listing date, index and fees, without writing files."""
    tables = LandedTables(spark, folder)
    return funds.master_from_feed(
        universe.listed_members(tables.sector_members, tables.fund_feed, day)
    ).accepted


SORT_MASTER_BY_LISTING_SQL = FUND_MASTER_FROM_FEED_SQL


def distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct codes in the index quotes."""
    return similarity.quoted_codes(LandedTables(spark, folder).index_quotes)


DISTINCT_CODES_SQL = (
    "SELECT DISTINCT index_code FROM index_quotes WHERE index_code IS NOT NULL"
)


def sort_single_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order the distinct index codes by Unicode code point."""
    return with_position(distinct_codes(spark, folder), ["index_code"])


SORT_SINGLE_KEY_SQL = f"SELECT row_number() OVER (ORDER BY index_code) AS position, * FROM ({DISTINCT_CODES_SQL})"


def last_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary feed's latest date, which is used as the date of the single-day export."""
    return LandedTables(spark, folder).primary_bars.agg(F.max("dt").alias("last_dt"))


LAST_TRADE_DATE_SQL = "SELECT max(dt) AS last_dt FROM primary_bars"
