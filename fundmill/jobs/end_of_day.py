"""Run all API jobs for a date, with support for resuming an interrupted run."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

from fundmill.jobs import daily_bars, funds, indices, units
from fundmill.jobs.outputs import Outputs
from fundmill.sources.landed import LandedTables
from fundmill.sources.versions import Progress
from fundmill.workspace import run_concurrently

logger = logging.getLogger(__name__)

DONE, FAILED = "done", "failed"

# These jobs must be rerun when `start` changes.
JOBS_USING_START_DATE = {"units_nav_history"}


def _build_jobs(
    tables: LandedTables, start: date, day: date, outputs: Outputs
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "fund_master_from_feed": lambda: funds.build_master_from_feed(
            tables, day, outputs
        ),
        "active_universe": lambda: funds.build_active_universe(tables, day, outputs),
        "daily_bars": lambda: daily_bars.build_daily_bars(tables, day, outputs),
        "units_nav_history": lambda: units.build_history(
            tables.series_responses, "units_nav", start, day, outputs
        ),
        "tracked_index_closes": lambda: indices.store_tracked_closes(
            tables, day, outputs
        ),
    }


def run_end_of_day(
    tables: LandedTables, start: date, day: date, outputs: Outputs
) -> DataFrame:
    """Run the pending jobs for `day`, and return every job's `status` and `stored_rows`.

    The jobs are independent and run concurrently, so one failure does not stop the others. A blocked day is
    expected and only recorded; any other error is recorded and re-raised after all jobs finish.
    """
    progress = Progress(outputs.spark, outputs.path(f"progress/end_of_day-{day}"))
    progress_lock = Lock()

    def run_job(name: str, job: Callable[[], DataFrame]) -> None:
        outcome = {"status": FAILED, "stored_rows": 0}
        try:
            outcome = {"status": DONE, "stored_rows": job().count()}
        except daily_bars.BlockedDayError as error:
            logger.error("%s failed: %s", name, error)
        finally:
            with progress_lock:
                progress.record({name: outcome | {"start": str(start)}})

    jobs = _build_jobs(tables, start, day, outputs)
    completed = {
        name
        for name, outcome in progress.read().items()
        if outcome["status"] == DONE
        and (name not in JOBS_USING_START_DATE or outcome.get("start") == str(start))
    }
    run_concurrently(
        outputs.spark,
        *(
            partial(run_job, name, job)
            for name, job in jobs.items()
            if name not in completed
        ),
    )

    outcomes = progress.read()
    rows = [
        (name, day, outcomes[name]["status"], outcomes[name]["stored_rows"])
        for name in jobs
    ]
    return outputs.spark.createDataFrame(
        rows, "job string, dt date, status string, stored_rows bigint"
    )
