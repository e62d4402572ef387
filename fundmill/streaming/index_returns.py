"""Incrementally update daily index returns from quotes that may arrive out of order."""

from bisect import bisect
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill import schemas
from fundmill.functions.numbers import is_finite
from fundmill.jobs.outputs import Outputs
from fundmill.plans.indices import (
    QUOTE_KEY,
    current_quotes,
    keyed_quotes,
    with_daily_returns,
)
from fundmill.sources.stored import DatePartitionedTable, distinct_days
from fundmill.streaming.stream import Stream, checkpointed_writer, read_inbox
from fundmill.workspace import stage

RETURN_ROW = f"{schemas.INDEX_QUOTE}, previous_dt date, daily_return double"

# Nearly every index has a close within this many daily partitions before and after a quote.
NEARBY_DAYS = 5


def _read_surrounding_closes(
    quotes: DatePartitionedTable, affected_df: DataFrame, days: list[date]
) -> DataFrame:
    """Read each affected index's closes, from the one before its first updated date to the one after its last.

    Partitions far from the batch's dates are read only for indices that have no such close nearby.
    """

    def read_closes(periods: list[date], indices_df: DataFrame) -> DataFrame:
        return (
            quotes.read_periods(periods)
            .where(is_finite("close"))
            .drop("row_id")
            .join(indices_df, "index_code")
        )

    stored_days = quotes.periods()
    start = max(stored_days.index(days[0]) - NEARBY_DAYS, 0)
    end = bisect(stored_days, days[-1]) + NEARBY_DAYS
    closes_df = nearby_df = read_closes(stored_days[start:end], affected_df)
    for fallback_days, predicate in (
        (stored_days[:start], "dt < array_min(dates)"),
        (stored_days[end:], "dt > array_max(dates)"),
    ):
        unmatched_df = affected_df.join(
            nearby_df.where(predicate).select("index_code"), "index_code", "left_anti"
        )
        if fallback_days and not unmatched_df.isEmpty():
            closes_df = closes_df.unionByName(read_closes(fallback_days, unmatched_df))
    return closes_df


def renewed_returns(
    quotes: DatePartitionedTable, arrived: DataFrame, days: list[date]
) -> DataFrame:
    """Recompute the returns whose interval `[previous_dt, dt]` contains an `arrived` quote for the same index."""
    affected_df = stage(
        arrived.groupBy("index_code").agg(F.collect_set("dt").alias("dates"))
    )
    is_affected = "exists(dates, day -> day <= dt AND (previous_dt IS NULL OR day >= previous_dt))"
    return stage(
        with_daily_returns(_read_surrounding_closes(quotes, affected_df, days))
        .where(is_affected)
        .drop("dates")
    )


def index_returns_stream(inbox: str, outputs: Outputs) -> Stream:
    """Maintain a table of index closes and their returns relative to the previous close.

    A late, corrected or retracted quote also changes the next row, however much later that is. Each micro-batch
    recomputes only the affected rows and rewrites only the daily partitions that contain them.
    """
    quotes = outputs.daily_table("current_index_quotes", order=())
    returns = outputs.daily_table("index_returns", RETURN_ROW, order=())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = keyed_quotes(batch_df)
        if not (days := quotes.merge(updates_df, current_quotes)):
            return
        recomputed_df = renewed_returns(quotes, updates_df, days)
        changed_days = {*days, *distinct_days(recomputed_df)}
        stale_keys_df = (
            updates_df.select(*QUOTE_KEY)
            .union(recomputed_df.select(*QUOTE_KEY))
            .distinct()
        )
        unchanged_df = returns.read_periods(changed_days).join(
            stale_keys_df, list(QUOTE_KEY), "left_anti"
        )
        returns.replace_periods(unchanged_df.unionByName(recomputed_df), changed_days)

    stream_df = read_inbox(outputs.spark, inbox, schemas.INDEX_QUOTES)
    return Stream(
        checkpointed_writer(stream_df, outputs, "index_returns").foreachBatch(
            upsert_batch
        ),
        returns.read,
    )
