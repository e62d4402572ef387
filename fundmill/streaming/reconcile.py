"""Reconcile the primary and vendor feeds incrementally, regardless of arrival order.

A stream-stream join would drop rows that arrive behind its watermark and would need its skewed keys known up front.
Instead, each micro-batch is written to a table and batch-joined with the stored batches that could contain a match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill import schemas
from fundmill.functions.numbers import zero_if_idle
from fundmill.jobs.outputs import Outputs
from fundmill.operators.joins import salted_join
from fundmill.plans.reconcile import MATCH_KEY, supplement_rows
from fundmill.sources.ranges import Between
from fundmill.streaming.stream import Stream, checkpointed_writer, read_inbox

MAX_HOURS_APART = 1_440

MATCHED_BAR_SCHEMA = (
    "primary_row_id bigint, vendor_row_id bigint, code bigint, dt date, close bigint, volume bigint, "
    "turnover double, netvalue bigint"
)

# Value columns that each feed contributes to a matched row.
FEED_VALUES = {"primary": ("volume",), "vendor": ("turnover", "netvalue")}


def _tag_with_feed(df: DataFrame, feed: str) -> DataFrame:
    metadata_exprs = (f"'{feed}' AS feed", "row_id", "unix_micros(landed_at) AS landed")
    return df.dropna(subset=MATCH_KEY).selectExpr(
        *metadata_exprs, *MATCH_KEY, *FEED_VALUES[feed]
    )


def _select_join_side(df: DataFrame, feed: str) -> DataFrame:
    feed_df = df.where(F.col("feed") == feed)
    return feed_df.selectExpr(
        f"row_id AS {feed}_row_id",
        f"landed AS {feed}_landed",
        *MATCH_KEY,
        *FEED_VALUES[feed],
    )


def _join_feeds(
    primary_df: DataFrame, vendor_df: DataFrame, max_gap_micros: int
) -> DataFrame:
    joined_df = salted_join(
        _select_join_side(primary_df, "primary"),
        _select_join_side(vendor_df, "vendor"),
        MATCH_KEY,
    )
    turnover = zero_if_idle("turnover", "volume").alias("turnover")
    matched_df = joined_df.where(
        F.abs(F.col("primary_landed") - F.col("vendor_landed")) <= max_gap_micros
    )
    return matched_df.select(
        "primary_row_id", "vendor_row_id", *MATCH_KEY, "volume", turnover, "netvalue"
    )


def reconcile_stream(
    vendor_inbox: str,
    primary_inbox: str,
    outputs: Outputs,
    max_hours_apart: int = MAX_HOURS_APART,
) -> Stream:
    """Join the feeds on code, date and close, and append the pairs that landed within `max_hours_apart` of each other.

    Rows may arrive out of order, and late rows are never dropped. Each micro-batch reads only the stored parts whose
    date and landing-time ranges could match it. Retrying a batch overwrites its earlier output.
    """
    spark = outputs.spark
    max_gap_micros = max_hours_apart * 3_600 * 10**6
    feed_table = outputs.table("feed_rows")
    matched_table = outputs.table("matched_bars", MATCHED_BAR_SCHEMA)

    def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
        part_name = f"batch-{batch_id}"
        stats_exprs = (
            "count(*)",
            "min(landed)",
            "max(landed)",
            "unix_date(min(dt))",
            "unix_date(max(dt))",
        )
        row_count, min_landed, max_landed, *day_range = batch_df.selectExpr(
            *stats_exprs
        ).first()
        if not row_count:
            return
        feed_table.append(
            batch_df,
            part_name,
            {
                "rows": row_count,
                "ranges": {"landed": [min_landed, max_landed], "day": day_range},
            },
        )
        candidate_parts = feed_table.parts_matching(
            [
                Between(
                    "landed", min_landed - max_gap_micros, max_landed + max_gap_micros
                ),
                Between("day", *day_range),
            ]
        ) - {part_name}
        new_df = feed_table.read_parts({part_name})
        prior_df = feed_table.read_parts(candidate_parts).where(
            F.col("dt").between(*map(F.date_from_unix_date, map(F.lit, day_range)))
        )
        matched_df = _join_feeds(new_df, new_df.unionByName(prior_df), max_gap_micros)
        matched_table.append(
            (
                matched_df.unionByName(_join_feeds(prior_df, new_df, max_gap_micros))
                if candidate_parts
                else matched_df
            ),
            part_name,
        )

    vendor_df = _tag_with_feed(
        supplement_rows(read_inbox(spark, vendor_inbox, schemas.VENDOR_BARS)).accepted,
        "vendor",
    )
    primary_df = _tag_with_feed(
        read_inbox(spark, primary_inbox, schemas.PRIMARY_BARS), "primary"
    )
    stream_df = vendor_df.unionByName(primary_df, allowMissingColumns=True)
    return Stream(
        checkpointed_writer(stream_df, outputs, "reconcile").foreachBatch(
            reconcile_batch
        ),
        matched_table.read,
    )
