"""Queries on units outstanding, net asset values, fund flows and assets under management."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmill.jobs import units as unit_jobs
from fundmill.jobs.outputs import Outputs
from fundmill.plans import units
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF, HISTORY_START, split_by_landing_time
from fundmill.sources.landed import LandedTables

IN_RANGE = f"dt BETWEEN DATE '{HISTORY_START}' AND {sql.DAY}"


def units_nav_history(
    spark: SparkSession, folder: str, start: date = HISTORY_START, day: date = AS_OF
) -> DataFrame:
    """Return the daily history of units outstanding and fixed-point NAV for each fund."""
    responses = LandedTables(spark, folder).series_responses
    return unit_jobs.build_history(responses, "units_nav", start, day, Outputs(spark))


UNITS_NAV_HISTORY_SQL = f"""
    SELECT {sql.NUMBER} AS code, dt, {sql.known("float_unit")} AS float_unit, {sql.fixed("netvalue")} AS netvalue
    FROM {sql.series_entries("float_unit", "netvalue")}
    WHERE request_kind = 'units_nav' AND {sql.NUMBER} IS NOT NULL AND {IN_RANGE} AND {sql.fit("netvalue")}"""


def units_history(
    spark: SparkSession, folder: str, start: date = HISTORY_START, day: date = AS_OF
) -> DataFrame:
    """Return the daily history of units outstanding for each fund."""
    responses = LandedTables(spark, folder).series_responses
    return unit_jobs.build_history(responses, "units", start, day, Outputs(spark))


UNITS_HISTORY_SQL = f"""
    SELECT {sql.NUMBER} AS code, dt, {sql.known("float_unit")} AS float_unit FROM {sql.series_entries("float_unit")}
    WHERE request_kind = 'units' AND {sql.NUMBER} IS NOT NULL AND {IN_RANGE}"""


def failed_codes_to_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history requests that have never succeeded, so that only those are retried."""
    return unit_jobs.write_retry_lists(
        LandedTables(spark, folder).series_responses, Outputs(spark)
    )


FAILED_CODES_TO_RETRY_SQL = """
    SELECT code, request_kind, start_dt, end_dt, count(*) AS attempts, arg_max(error_code, response_id) AS last_error,
           arg_max(landed_at, response_id) AS last_tried_at
    FROM series_responses GROUP BY ALL HAVING bool_and(error_code <> 0)"""


def merge_units_nav_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge retried and overlapping responses into the latest valid units and NAV per fund and day."""
    initial_load, incremental_load = split_by_landing_time(
        LandedTables(spark, folder).series_responses
    )
    outputs = Outputs(spark)
    unit_jobs.merge_responses(initial_load, outputs)
    return unit_jobs.merge_responses(incremental_load, outputs)


def _latest_value_sql(field: str) -> str:
    valid_entries = f"""(
        SELECT * REPLACE ({sql.NUMBER} AS code) FROM {sql.series_entries(field)}
        WHERE {sql.NUMBER} IS NOT NULL AND dt IS NOT NULL AND isfinite({field}) AND {field} >= 0)"""
    return sql.latest(valid_entries, "code, dt", sql.LATEST_RESPONSE_ORDER)


MERGE_UNITS_NAV_RETRIES_SQL = f"""
    SELECT code, dt, float_unit, netvalue
    FROM {_latest_value_sql("float_unit")} u FULL JOIN {_latest_value_sql("netvalue")} n USING (code, dt)"""


def fund_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly inflows and outflows per fund, derived from changes in units outstanding."""
    return units.monthly_flows(LandedTables(spark, folder).series_responses)


_ASSET_OBSERVATIONS = sql.latest(
    f"""(SELECT *, float_unit * netvalue AS assets FROM {sql.series_entries("float_unit", "netvalue")}
         WHERE dt IS NOT NULL AND {sql.positive("float_unit")} AND {sql.positive("netvalue")})""",
    "code, dt",
    sql.LATEST_RESPONSE_ORDER,
)

FUND_FLOWS_SQL = f"""
    SELECT code, date_trunc('month', dt)::DATE AS month, count(*) AS points,
           coalesce(sum(flow) FILTER (flow > 0), 0) AS inflow, coalesce(-sum(flow) FILTER (flow < 0), 0) AS outflow,
           arg_max(assets, dt) AS end_assets
    FROM (SELECT *, (float_unit - lag(float_unit) OVER (PARTITION BY code ORDER BY dt)) * netvalue AS flow
          FROM {_ASSET_OBSERVATIONS})
    GROUP BY 1, 2"""


def assets_by_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return total fund assets per tracked index and day, with the largest fund's share."""
    tables = LandedTables(spark, folder)
    return units.assets_by_index(tables.series_responses, tables.fund_feed)


ASSETS_BY_INDEX_SQL = f"""
    SELECT tracking, dt, count(*) AS funds, sum(p.assets) AS assets,
           first(code ORDER BY p.assets DESC, code) AS largest_code, max(p.assets) / sum(p.assets) AS largest_share
    FROM {_ASSET_OBSERVATIONS} p JOIN (SELECT DISTINCT code, tracking FROM {sql.FUND_RECORDS}) USING (code)
    WHERE tracking IS NOT NULL GROUP BY tracking, dt"""
