"""Publish daily bars for tools outside Spark: one self-contained Arrow file per day, under a fixed name."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.numbers import exact_sum
from fundmill.jobs.daily_bars import get_active_quotes, count_responses_by_day
from fundmill.jobs.outputs import Outputs
from fundmill.plans import snapshots
from fundmill.sources.arrow_ipc import scan_files, write_day_files
from fundmill.sources.files import DataFile
from fundmill.sources.landed import LandedTables
from fundmill.workspace import stage

DAY_FILE_TEMPLATE = "{day.year}/etf1d_{day}.ipc"
PUBLISHED, BLOCKED = "published", "blocked"


def _summarize_day_files(
    spark: SparkSession, files: dict[date, DataFile], blocked: list[date]
) -> DataFrame:
    """Return one summary row per day, with statistics computed by reading back the published file."""
    records, corrupt_files = scan_files(
        spark, list(files.values()), snapshots.DAILY_BAR_SCHEMA
    )
    if corrupt_file := corrupt_files.first():
        raise OSError(f"Cannot read {corrupt_file.file} back: {corrupt_file.reason}")
    statuses = [(day, PUBLISHED, file.name) for day, file in files.items()] + [
        (day, BLOCKED, None) for day in blocked
    ]
    return (
        spark.createDataFrame(statuses, "dt date, status string, path string")
        .join(records.drop("dt").withColumnRenamed("file", "path"), "path", "left")
        .groupBy("dt", "status", "path")
        .agg(
            F.expr("count(position) AS bars"),
            F.expr("min_by(code, position) AS first_code"),
            F.expr("max_by(code, position) AS last_code"),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}_sum")
                for name in ("close", "netvalue")
            ),
            *(exact_sum(name).alias(f"{name}_sum") for name in ("volume", "amount")),
        )
    )


def publish_day_files(
    tables: LandedTables, outputs: Outputs, only: date | None = None
) -> DataFrame:
    """Write the active funds' bars for every landed date, or just the date `only`, and summarize each file.

    A rerun overwrites only the files for its dates. Dates blocked by a failed response are skipped,
    so any file published before the failure is left in place.
    """
    responses = tables.snapshot_responses.where(
        F.lit(True) if only is None else F.col("dt") == only
    )
    landed_days = count_responses_by_day(responses).collect()
    days = [day.dt for day in landed_days if not day.failed]
    name = f"day_files-{only or 'all'}"
    responses = responses.where(F.col("dt").isin(days))
    bars, rejected = snapshots.quotes_to_bars(
        stage(snapshots.latest_answers(get_active_quotes(responses, days, tables)))
    )
    write = partial(write_day_files, bars, days, outputs.root, DAY_FILE_TEMPLATE)
    files = outputs.store_and_set_aside(
        write, name, rejected, snapshots.skipped_responses(responses)
    )
    return outputs.report(name).replace(
        _summarize_day_files(
            outputs.spark, files, [day.dt for day in landed_days if day.failed]
        )
    )
