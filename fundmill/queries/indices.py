"""Queries on index closing prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmill.jobs import indices as index_jobs
from fundmill.jobs.outputs import Outputs
from fundmill.plans import indices
from fundmill.queries import sql
from fundmill.queries.defaults import AS_OF
from fundmill.sources.landed import LandedTables


def tracked_index_closes(
    spark: SparkSession, folder: str, day: date = AS_OF
) -> DataFrame:
    """Store one day's closing prices for indices tracked by listed non-money-market funds."""
    return index_jobs.store_tracked_closes(
        LandedTables(spark, folder), day, Outputs(spark)
    )


TRACKED_INDEX_CLOSES_SQL = f"""
    SELECT index_code, dt, {sql.known("close")} AS close FROM {sql.QUOTES}
    WHERE dt = {sql.DAY} AND index_code IN (
        SELECT tracking FROM {sql.FUND_RECORDS}
        WHERE {sql.in_sector("etf_non_money")} AND listdate BETWEEN DATE '1901-01-01' AND {sql.DAY})"""


def tracked_index_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the full closing price history of tracked indices as input for the correlation jobs."""
    return index_jobs.store_tracked_history(LandedTables(spark, folder), Outputs(spark))


TRACKED_INDEX_HISTORY_SQL = f"""
    SELECT index_code, dt, close, count(DISTINCT code) FILTER (listdate <= dt) AS listed_funds
    FROM {sql.CLOSES} JOIN {sql.FUND_RECORDS} ON tracking = index_code
    WHERE listdate >= DATE '1901-01-01' AND code IN (SELECT code FROM sector_members WHERE sector_id = 'etf_non_money')
    GROUP BY ALL"""


def pivot_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot closing prices into one array per date, ordered by index code, with nulls for missing values."""
    return index_jobs.store_close_matrix(
        LandedTables(spark, folder).index_quotes, Outputs(spark)
    )


PIVOT_CLOSES_SQL = f"""
    WITH quotes AS {sql.QUOTES},
    cells AS (SELECT dt, unnest((SELECT list(DISTINCT index_code) FROM quotes)) AS index_code FROM quotes GROUP BY dt)
    SELECT dt, list({sql.known("close")} ORDER BY index_code) AS closes, count({sql.known("close")}) AS quoted
    FROM cells LEFT JOIN quotes USING (dt, index_code) GROUP BY dt"""


def benchmark_returns_and_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily returns and ranks used to correlate each index with the most-tracked index."""
    tables = LandedTables(spark, folder)
    return indices.returns_against_benchmark(tables.index_quotes, tables.fund_feed)


BENCHMARK_RETURNS_AND_RANKS_SQL = f"""
    WITH closes AS {sql.CLOSES},
    most_tracked AS (SELECT tracking FROM {sql.FUND_RECORDS} WHERE tracking IN (SELECT index_code FROM closes)
                     GROUP BY tracking ORDER BY count(DISTINCT code) DESC, tracking LIMIT 1),
    aligned AS (SELECT a.index_code, b.index_code AS benchmark_code, a.dt, a.close AS x, b.close AS y
                FROM closes a JOIN closes b ON a.dt = b.dt AND a.index_code <> b.index_code
                WHERE b.index_code IN (SELECT tracking FROM most_tracked))
    SELECT index_code, dt, benchmark_code, x_return AS index_return, y_return AS benchmark_return,
           x_rank AS index_rank, y_rank AS benchmark_rank
    FROM {sql.ranked_returns("aligned", "index_code, benchmark_code")}"""
