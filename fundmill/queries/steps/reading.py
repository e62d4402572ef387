"""Queries that return the output of each reader and lookup used by the jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.text import parse_delivery_number
from fundmill.jobs.bar_files import load_supplement_lines
from fundmill.jobs.outputs import Outputs
from fundmill.operators.screening import split_flagged
from fundmill.plans import snapshots, units, universe
from fundmill.plans.universe import ALL_FUNDS, NON_MONEY_FUNDS
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF, HISTORY_START
from fundmill.queries.units import IN_RANGE, UNITS_HISTORY_SQL, UNITS_NAV_HISTORY_SQL
from fundmill.sources import exports, landing
from fundmill.sources.landed import LandedTables
from fundmill.workspace import scratch_folder


def scan_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read the parseable rows of the GBK supplement files using each file's own header, without scaling values."""
    outputs = Outputs(spark)
    export = landing.land_files(
        LandedTables(spark, folder).supplement_files, outputs.path("inbox"), "csv"
    )
    parsed_df = load_supplement_lines(export, outputs)
    return parsed_df.select(
        parse_delivery_number("file").alias("file_id"), *exports.SUPPLEMENT_HEADERS
    )


def scan_snapshot_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the single-day export from TSV, mapping columns by position."""
    files = landing.land_day_export(
        LandedTables(spark, folder).day_export, scratch_folder(spark)
    )
    return split_flagged(exports.read_day_export(spark, files)).accepted.select(
        *exports.DAY_HEADERS
    )


SCAN_SNAPSHOT_TSV_SQL = f"""
    SELECT code, name, {sql.known("close")} AS close, turnover, {sql.known("netvalue")} AS netvalue FROM day_export"""


def scan_fund_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fund export from TSV, mapping columns by header."""
    files = landing.land_fund_export(
        LandedTables(spark, folder).fund_export, scratch_folder(spark)
    )
    return split_flagged(exports.read_fund_export(spark, files)).accepted.select(
        *exports.FUND_HEADERS
    )


SCAN_FUND_EXPORT_SQL = f"SELECT * EXCLUDE (row_id) REPLACE ({sql.select_list(sql.known, ('mer', 'cer'))}) FROM fund_export"


def sector_members(
    spark: SparkSession, folder: str, day: date = AS_OF, sector: str = ALL_FUNDS
) -> DataFrame:
    """Return the codes of a sector's members on `day`."""
    return universe.sector_codes(
        LandedTables(spark, folder).sector_members, sector, day
    )


SECTOR_MEMBERS_SQL = f"SELECT DISTINCT code FROM sector_members WHERE sector_id = 'etf_all' AND dt = {sql.DAY}"


def fund_attributes(
    spark: SparkSession, folder: str, day: date = AS_OF, sector: str = ALL_FUNDS
) -> DataFrame:
    """Return the raw API records for a sector's members."""
    return universe.filter_to_universe(
        LandedTables(spark, folder).fund_feed,
        sector_members(spark, folder, day, sector),
    )


FUND_ATTRIBUTES_SQL = f"SELECT * FROM fund_feed WHERE {sql.in_sector('etf_all')}"


def quotes_on_date(
    spark: SparkSession, folder: str, day: date = AS_OF, sector: str = NON_MONEY_FUNDS
) -> DataFrame:
    """Return the raw quotes for a sector's members on `day`."""
    quotes = snapshots.explode_quotes(
        LandedTables(spark, folder).snapshot_responses.where(F.col("dt") == day)
    )
    return universe.filter_to_universe(
        quotes, sector_members(spark, folder, day, sector)
    )


QUOTES_ON_DATE_SQL = f"SELECT * FROM {sql.SNAPSHOT_QUOTES} WHERE dt = {sql.DAY} AND {sql.in_sector('etf_non_money')}"


def unpack_series(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid history response into one row of raw units and NAV per date."""
    return units.explode_series(
        LandedTables(spark, folder).series_responses, units.UNITS_NAV_FIELDS
    )


UNPACK_SERIES_SQL = f"""
    SELECT response_id, code, position::INT AS position, dt, {sql.select_list(sql.known, units.UNITS_NAV_FIELDS)}
    FROM {sql.series_entries(*units.UNITS_NAV_FIELDS)}"""


def series_in_range(
    spark: SparkSession, folder: str, start: date = HISTORY_START, day: date = AS_OF
) -> DataFrame:
    """Return the raw units and NAV of exchange-traded funds from `start` to `day`, inclusive."""
    in_range_df = unpack_series(spark, folder).where(F.col("dt").between(start, day))
    return universe.filter_to_universe(in_range_df, sector_members(spark, folder, day))


SERIES_IN_RANGE_SQL = (
    f"{UNPACK_SERIES_SQL} WHERE {IN_RANGE} AND {sql.in_sector('etf_all')}"
)


def union_batches(
    spark: SparkSession, folder: str, start: date = HISTORY_START, day: date = AS_OF
) -> DataFrame:
    """Union the histories of both request kinds, keeping duplicates."""
    responses = LandedTables(spark, folder).series_responses
    units_nav_df, units_df = (
        units.history(responses, kind, start, day).rows.withColumn(
            "request_kind", F.lit(kind)
        )
        for kind in units.REQUEST_FIELDS
    )
    return units_nav_df.unionByName(units_df, allowMissingColumns=True)


UNION_BATCHES_SQL = f"""
    SELECT *, 'units_nav' AS request_kind FROM ({UNITS_NAV_HISTORY_SQL})
    UNION ALL BY NAME SELECT *, 'units' AS request_kind FROM ({UNITS_HISTORY_SQL})"""
