"""Query that runs all API jobs for a given date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmill.jobs.end_of_day import run_end_of_day
from fundmill.jobs.outputs import Outputs
from fundmill.queries import bars, funds, indices, sql, units
from fundmill.queries.defaults import AS_OF, HISTORY_START
from fundmill.sources.landed import LandedTables


def end_of_day_run(
    spark: SparkSession, folder: str, start: date = HISTORY_START, day: date = AS_OF
) -> DataFrame:
    """Run the resumable end-of-day pipeline for a date and return each job's status and stored row count."""
    return run_end_of_day(LandedTables(spark, folder), start, day, Outputs(spark))


_IS_BLOCKED = f"EXISTS (SELECT * FROM snapshot_responses WHERE dt = {sql.DAY} AND error_code <> 0)"

END_OF_DAY_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{job}' AS job, {sql.DAY} AS dt, if({failure_condition}, 'failed', 'done') AS status,
               (SELECT count(*) FROM ({job_sql})) AS stored_rows"""
    for job, job_sql, failure_condition in [
        ("fund_master_from_feed", funds.FUND_MASTER_FROM_FEED_SQL, "false"),
        ("active_universe", funds.ACTIVE_UNIVERSE_SQL, "false"),
        ("daily_bars", bars.DAILY_BARS_SQL, _IS_BLOCKED),
        ("units_nav_history", units.UNITS_NAV_HISTORY_SQL, "false"),
        ("tracked_index_closes", indices.TRACKED_INDEX_CLOSES_SQL, "false"),
    ]
)
