"""Streaming jobs for bars and quotes.

These jobs accept arbitrarily late data. State per fund and day is therefore stored in date-partitioned tables
rather than in the state store, and each micro-batch rewrites only the affected partitions. Each step is an
idempotent upsert or overwrite, so Spark can safely replay a micro-batch after a restart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill import schemas
from fundmill.functions.numbers import is_positive
from fundmill.jobs.daily_bars import get_active_quotes, bar_store, store_bars
from fundmill.jobs.outputs import Outputs
from fundmill.plans import bars, snapshots, trading
from fundmill.sources.landed import LandedTables
from fundmill.sources.stored import distinct_days
from fundmill.streaming.stream import (
    Stream,
    checkpointed_writer,
    read_inbox,
    stream_session,
)


def daily_bars_stream(inbox: str, tables: LandedTables, outputs: Outputs) -> Stream:
    """Update the daily bars of active funds as quote responses arrive.

    Failed responses are quarantined and do not block the stream. Sector lists and fund records are reloaded for each
    micro-batch, so a day's list must have landed before its quotes.
    """
    responses_table = outputs.daily_table("latest_answers", order=())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch_df)
        responses_table.merge(
            get_active_quotes(batch_df, days, tables), snapshots.latest_answers, days
        )
        store_bars(
            responses_table.read_periods(days),
            batch_df,
            days,
            outputs,
            f"daily_bars-batch-{batch_id}",
        )

    stream_df = read_inbox(outputs.spark, inbox, schemas.SNAPSHOT_RESPONSES)
    return Stream(
        checkpointed_writer(stream_df, outputs, "daily_bars").foreachBatch(
            upsert_batch
        ),
        bar_store(outputs).read,
    )


def market_totals_stream(inbox: str, outputs: Outputs) -> Stream:
    """Update daily market totals as primary bars arrive. A correction replaces the bar's previous contribution."""
    stream_df = read_inbox(outputs.spark, inbox, schemas.PRIMARY_BARS)
    bars_table = outputs.daily_table("current_primary_bars", order=())
    totals_table = outputs.table(
        "market_totals", schemas.schema_ddl(trading.market_totals(stream_df))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = batch_df.where(bars.HAS_KEY).select(
            "row_id", *schemas.PRIMARY_COLUMNS
        )
        days = bars_table.merge(keyed_df, bars.current_primary_bars)
        unchanged_df = totals_table.read().where(~F.col("dt").isin(days))
        totals_table.replace(
            unchanged_df.unionByName(
                trading.market_totals(bars_table.read_periods(days))
            ).hint("rebalance")
        )

    return Stream(
        checkpointed_writer(stream_df, outputs, "market_totals").foreachBatch(
            upsert_batch
        ),
        totals_table.read,
    )


def latest_quotes_stream(inbox: str, outputs: Outputs) -> Stream:
    """Maintain a table of each fund's latest close and NAV. Streaming state is one small row per six-digit code."""

    def get_latest(name: str) -> Column:
        return F.max(
            F.when(
                is_positive(name), F.struct("dt", "row_id", F.col(name).alias("value"))
            )
        ).alias(name)

    latest_df = (
        bars.keyed_vendor_rows(
            read_inbox(stream_session(outputs.spark), inbox, schemas.VENDOR_BARS)
        )
        .groupBy("code")
        .agg(
            get_latest("close"), get_latest("netvalue"), F.expr("count(*) AS rows_seen")
        )
        .select(
            "code",
            "close.dt",
            "close.value",
            "netvalue.dt",
            "netvalue.value",
            "rows_seen",
        )
        .toDF("code", "close_dt", "close", "nav_dt", "netvalue", "rows_seen")
    )
    table = outputs.table("latest_quotes", schemas.schema_ddl(latest_df))
    writer = checkpointed_writer(latest_df, outputs, "latest_quotes").outputMode(
        "complete"
    )
    return Stream(
        writer.foreachBatch(lambda batch_df, batch_id: table.replace(batch_df)),
        table.read,
    )
