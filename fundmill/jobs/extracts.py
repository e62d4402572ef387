"""Store the primary history in Arrow files and extract subsets without a full scan."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.text import fund_number
from fundmill.jobs.outputs import Outputs
from fundmill.operators.screening import validate_rows
from fundmill.plans.bars import current_primary_bars
from fundmill.plans.universe import sector_codes
from fundmill.schemas import PRIMARY_COLUMNS
from fundmill.sources.arrow_ipc import (
    count_records,
    out_of_range_flags,
    read_arrow,
    write_history,
)
from fundmill.sources.ranges import Between, OneOf


def write_unsigned_history(bars: DataFrame, name: str, outputs: Outputs) -> str:
    """Publish primary bars by month as the Arrow output `name`, quarantining rows that do not fit unsigned types."""
    bars, observation = bars.select(*PRIMARY_COLUMNS), Observation()
    reject_rules = {
        f"bad_{column}": condition
        for column, condition in out_of_range_flags(bars).items()
    }
    valid, rejected = validate_rows(bars, reject_rules, staged=True, tally=observation)
    return outputs.store_and_set_aside(
        lambda: write_history(valid, outputs.root, name, tally=observation),
        name,
        rejected,
    )


def store_primary_history(primary_bars: DataFrame, outputs: Outputs) -> str:
    """Publish the latest record for each fund and day as `primary_history`, and return its path."""
    return write_unsigned_history(
        current_primary_bars(primary_bars), "primary_history", outputs
    )


def get_sector_funds(members: DataFrame, sector: str, day: date) -> list[int]:
    """Collect a sector's fund numbers on `day` to the driver. They have six digits, so there are at most a million."""
    fund_numbers = (
        sector_codes(members, sector, day)
        .select(fund_number("code").alias("code"))
        .dropna()
        .distinct()
    )
    return fund_numbers.toArrow()["code"].to_pylist()


def top_funds_by_bar_count(
    spark: SparkSession, history: str, limit: int = 1
) -> list[int]:
    """Return the top `limit` funds by bar count, breaking ties by lowest code. Only the `code` column is decoded."""
    bar_counts = read_arrow(spark, history, "code bigint").groupBy("code").count()
    return [row.code for row in bar_counts.orderBy(F.desc("count"), "code").take(limit)]


def extract_bars(
    history: str,
    outputs: Outputs,
    request: str = "extract",
    since: date | None = None,
    until: date | None = None,
    funds: Collection[int] | None = None,
) -> DataFrame:
    """Write the bars for `funds` from `since` through `until` to `extracts/REQUEST`. `None` disables a filter.

    `history` is any Arrow output of this library with `code` and `dt`. The report `extracts/REQUEST` counts the
    records `stored` in the history, `decoded` by the tasks and `returned` in the extract.
    """
    spark, name = outputs.spark, f"extracts/{request}"
    predicates = [Between("dt", since, until)] if since or until else []
    predicates += [] if funds is None else [OneOf("code", funds)]
    stored_count = count_records(spark, history)
    decoded_count = spark.sparkContext.accumulator(0)
    bars = outputs.table(name).replace(
        read_arrow(spark, history, where=predicates, decoded=decoded_count)
    )
    metrics = (
        F.lit(request),
        F.lit(stored_count).cast("bigint"),
        F.lit(decoded_count.value).cast("bigint"),
        F.count("*"),
    )
    outputs.report(name).replace(
        bars.select(*metrics).toDF("request", "stored", "decoded", "returned")
    )
    return bars
