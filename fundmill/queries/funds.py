"""Queries on fund records and sector membership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmill.jobs import funds as fund_jobs
from fundmill.jobs.outputs import Outputs
from fundmill.operators.calendar import TradingCalendar
from fundmill.plans import funds, universe
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF
from fundmill.sources.landed import LandedTables
from fundmill.sources.landing import land_fund_export

LISTED_MEMBERS = f"""(
    SELECT * FROM {sql.FUND_RECORDS}
    WHERE {sql.in_sector("etf_all")} AND {sql.NOT_MONEY_MARKET} AND listdate BETWEEN DATE '1901-01-01' AND {sql.DAY})"""


def fund_master_from_export(
    spark: SparkSession, folder: str, day: date = AS_OF
) -> DataFrame:
    """Build the master table of listed non-money-market funds from the fund export, sorted by index and fees."""
    outputs = Outputs(spark)
    export = land_fund_export(
        LandedTables(spark, folder).fund_export, outputs.path("inbox")
    )
    return fund_jobs.build_master_from_export(export, day, outputs)


FUND_MASTER_FROM_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY tracking NULLS FIRST, fees NULLS FIRST, listdate, code, row_id) AS position,
           * EXCLUDE (row_id)
    FROM (SELECT row_id, {sql.NUMBER} AS code, name, upper(tracking) AS tracking, {sql.CATEGORY} AS type,
                 {sql.FEES} AS fees, listdate, maturitydate
          FROM fund_export WHERE listdate <= {sql.DAY} AND {sql.NOT_MONEY_MARKET} AND {sql.NUMBER} IS NOT NULL)"""


def fund_master_from_feed(
    spark: SparkSession, folder: str, day: date = AS_OF
) -> DataFrame:
    """Build the master table of listed non-money-market funds from API records, sorted by listing date."""
    return fund_jobs.build_master_from_feed(
        LandedTables(spark, folder), day, Outputs(spark)
    )


FUND_MASTER_FROM_FEED_SQL = f"""
    SELECT row_number() OVER (ORDER BY listdate, tracking NULLS FIRST, fees NULLS FIRST, text_code) AS position,
           * EXCLUDE (text_code)
    FROM (SELECT code AS text_code, {sql.NUMBER} AS code, name, tracking, {sql.CATEGORY} AS type, {sql.FEES} AS fees,
                 listdate, maturitydate
          FROM {LISTED_MEMBERS} WHERE {sql.NUMBER} IS NOT NULL AND (maturity_text IS NULL) = (maturitydate IS NULL))"""


def fund_code_list(spark: SparkSession, folder: str, day: date = AS_OF) -> DataFrame:
    """Export the sorted string codes of listed non-money-market funds for use in history requests."""
    return fund_jobs.export_code_list(LandedTables(spark, folder), day, Outputs(spark))


FUND_CODE_LIST_SQL = f"SELECT row_number() OVER (ORDER BY code) AS position, code FROM {LISTED_MEMBERS} GROUP BY code"


def active_universe(spark: SparkSession, folder: str, day: date = AS_OF) -> DataFrame:
    """Return the non-money-market funds that are listed and have not matured as of the given date."""
    return fund_jobs.build_active_universe(
        LandedTables(spark, folder), day, Outputs(spark)
    )


ACTIVE_UNIVERSE_SQL = f"""
    SELECT DISTINCT code, type, listdate, maturitydate FROM {sql.FUND_RECORDS}
    WHERE {sql.in_sector("etf_all")} AND {sql.NOT_MONEY_MARKET} AND {sql.live(sql.DAY)}"""


def active_universe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point-in-time universe of active funds for each trading day, to avoid survivorship bias."""
    tables = LandedTables(spark, folder)
    return universe.active_history(
        tables.sector_members, tables.fund_feed, TradingCalendar(tables.trading_days)
    )


ACTIVE_UNIVERSE_HISTORY_SQL = f"""
    WITH lists AS (SELECT dt AS list_dt, code FROM sector_members WHERE sector_id = 'etf_all'),
    days AS (SELECT dt, (SELECT max(list_dt) FROM lists WHERE list_dt <= dt) AS list_dt FROM trading_days)
    SELECT DISTINCT dt, code, list_dt FROM days JOIN lists USING (list_dt) JOIN {sql.FUND_RECORDS} USING (code)
    WHERE {sql.NOT_MONEY_MARKET} AND {sql.live("dt")}"""


def sector_membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund's sector membership intervals with entry and exit dates."""
    return universe.membership_intervals(LandedTables(spark, folder).sector_members)


SECTOR_MEMBERSHIP_SPELLS_SQL = """
    WITH members AS (SELECT DISTINCT * FROM sector_members),
    absent AS (SELECT * FROM (SELECT DISTINCT sector_id, dt FROM members)
               JOIN (SELECT DISTINCT sector_id, code FROM members) USING (sector_id)
               ANTI JOIN members USING (sector_id, dt, code))
    SELECT m.sector_id, m.code, min(m.dt) AS first_dt, max(m.dt) AS last_dt, a.dt AS left_dt, count(*) AS lists
    FROM members m ASOF LEFT JOIN absent a ON a.sector_id = m.sector_id AND a.code = m.code AND m.dt < a.dt
    GROUP BY m.sector_id, m.code, a.dt"""


def merge_fund_master(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a newer export into the fund master and return each record with its merge action and changed fields."""
    return fund_jobs.merge_fund_export(LandedTables(spark, folder), Outputs(spark))


_COMPARED_COLUMNS = f"code, name, upper(tracking) AS tracking, type, {sql.select_list(sql.known, ('mer', 'cer'))}"
_INCOMING_RECORDS = sql.latest(
    f"(SELECT * REPLACE ({sql.NUMBER} AS code) FROM fund_export)", "code"
)
_CHANGED_FIELD_CASES = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM i.{name} THEN '{name}' END"
    for name in funds.MERGED_FIELDS
)

MERGE_FUND_MASTER_SQL = f"""
    SELECT coalesce(i.code, s.code) AS code,
           {sql.select_list("CASE WHEN i.code IS NULL THEN s.{0} ELSE i.{0} END".format, funds.MERGED_FIELDS)},
           CASE WHEN s.code IS NULL THEN 'inserted' WHEN i.code IS NULL THEN 'kept'
                WHEN concat_ws(',', {_CHANGED_FIELD_CASES}) <> '' THEN 'updated' ELSE 'unchanged' END AS action,
           CASE WHEN action = 'updated' THEN concat_ws(',', {_CHANGED_FIELD_CASES}) END AS changed_fields
    FROM (SELECT {_COMPARED_COLUMNS} FROM {sql.DEDUPLICATED_FUND_RECORDS}) s
    FULL JOIN (SELECT {_COMPARED_COLUMNS} FROM {_INCOMING_RECORDS} WHERE code IS NOT NULL) i ON i.code = s.code"""


def cheapest_fund_per_index(
    spark: SparkSession, folder: str, day: date = AS_OF
) -> DataFrame:
    """Return the active fund with the lowest fees for each tracked index."""
    return funds.cheapest_fund_per_index(LandedTables(spark, folder).fund_feed, day)


LIVE_FUNDS_WITH_FEES = f"""(
    SELECT DISTINCT code, name, tracking, type, listdate, {sql.FEES} AS fees FROM {sql.FUND_RECORDS}
    WHERE tracking IS NOT NULL AND isfinite(mer) AND isfinite(cer) AND {sql.live(sql.DAY)})"""

CHEAPEST_FUND_PER_INDEX_SQL = f"""
    SELECT tracking, code, name, fees, listdate, count(*) OVER w AS candidates, max(fees) OVER w AS highest_fees
    FROM {LIVE_FUNDS_WITH_FEES} WHERE {sql.NOT_MONEY_MARKET} WINDOW w AS (PARTITION BY tracking)
    QUALIFY row_number() OVER (w ORDER BY fees, listdate, code) = 1"""
