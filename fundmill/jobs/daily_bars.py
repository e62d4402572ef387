"""Jobs that build the active funds' daily bars from quote responses."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.jobs.outputs import Outputs
from fundmill.plans import snapshots, universe
from fundmill.sources.landed import LandedTables
from fundmill.sources.stored import DatePartitionedTable
from fundmill.sources.versions import Progress
from fundmill.workspace import checkpoint

logger = logging.getLogger(__name__)

DAYS_PER_BATCH = 64


class BlockedDayError(RuntimeError):
    """Raised when a failed response would leave a day's bars incomplete."""


def bar_store(outputs: Outputs) -> DatePartitionedTable:
    return outputs.daily_table("daily_bars", snapshots.DAILY_BAR_SCHEMA)


def get_active_quotes(
    responses: DataFrame, days: Collection[date], tables: LandedTables
) -> DataFrame:
    """Return the quotes for `days`, restricted to funds that were active on the quote date."""
    members = tables.sector_members.where(F.col("dt").isin(list(days)))
    return snapshots.active_quotes(
        responses, universe.active_by_list_date(members, tables.fund_feed)
    )


def store_bars(
    quotes: DataFrame,
    responses: DataFrame,
    days: Collection[date],
    outputs: Outputs,
    name: str,
) -> None:
    """Overwrite the `days` partitions with bars from the latest `quotes`, and quarantine rejected rows under `name`."""
    bars, rejected = snapshots.quotes_to_bars(quotes)
    skipped = snapshots.skipped_responses(responses)
    outputs.store_and_set_aside(
        lambda: bar_store(outputs).replace_periods(bars, days), name, rejected, skipped
    )


def _store_days(
    tables: LandedTables, days: Collection[date], outputs: Outputs, name: str
) -> None:
    responses = tables.snapshot_responses.where(F.col("dt").isin(list(days)))
    latest_quotes = checkpoint(
        snapshots.latest_answers(get_active_quotes(responses, days, tables))
    )
    store_bars(latest_quotes, responses, days, outputs, name)


def count_responses_by_day(responses: DataFrame) -> DataFrame:
    return responses.groupBy("dt").agg(
        F.expr("count(*) AS responses"), F.expr("count_if(error_code != 0) AS failed")
    )


def require_publishable(responses: DataFrame, day: date) -> None:
    """Raise `BlockedDayError` if any of the day's responses failed."""
    failed = responses.where((F.col("dt") == day) & (F.col("error_code") != 0))
    if failure := failed.select("response_id", "error_code").first():
        raise BlockedDayError(
            f"{day}: response {failure.response_id} failed with error {failure.error_code}"
        )


def build_daily_bars(tables: LandedTables, day: date, outputs: Outputs) -> DataFrame:
    """Write one day's bars, overwriting only that date partition. Nothing is written for a blocked day."""
    require_publishable(tables.snapshot_responses, day)
    _store_days(tables, [day], outputs, f"daily_bars-{day}")
    return bar_store(outputs).read_periods([day])


def backfill_daily_bars(
    tables: LandedTables, outputs: Outputs, days_per_step: int = DAYS_PER_BATCH
) -> DataFrame:
    """Backfill bars for every landed date that is not blocked, and report the blocked dates.

    Progress is recorded after each batch. A rerun builds only the dates that are unfinished or have
    received new responses. The result excludes blocked dates even if an earlier run stored them.
    """
    response_counts = count_responses_by_day(tables.snapshot_responses)
    landed_days = sorted(response_counts.collect())
    progress = Progress(outputs.spark, outputs.path("progress/daily_bars"))
    saved_state = progress.read()

    blocked = {str(day.dt): day.failed for day in landed_days if day.failed}
    if blocked:
        logger.warning("Failed responses block the bars of %s", ", ".join(blocked))
    if blocked != saved_state.get("blocked"):
        outputs.report("blocked_days").replace(
            response_counts.where("failed > 0").select("dt", "failed")
        )
        progress.record({"blocked": blocked})

    pending = [
        day
        for day in landed_days
        if not day.failed and saved_state.get(str(day.dt)) != day.responses
    ]
    for start in range(0, len(pending), days_per_step):
        batch = pending[start : start + days_per_step]
        _store_days(
            tables,
            [day.dt for day in batch],
            outputs,
            f"daily_bars-{batch[0].dt}-{batch[-1].dt}",
        )
        progress.record({str(day.dt): day.responses for day in batch})
    store = bar_store(outputs)
    return store.read_periods(
        [day for day in store.periods() if str(day) not in blocked]
    )
