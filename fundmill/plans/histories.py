"""Build a continuous bar history from multiple incomplete sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.numbers import is_positive, zero_if_idle
from fundmill.functions.text import parse_delivery_number
from fundmill.operators.calendar import TradingCalendar
from fundmill.operators.latest import latest_per_key
from fundmill.plans.bars import current_primary_bars, history_bars
from fundmill.plans.reconcile import MATCH_KEY
from fundmill.schemas import BAR_KEY, PRIMARY_BAR, PRIMARY_COLUMNS

SPLICED_BAR_SCHEMA = (
    f"{PRIMARY_BAR}, turnover double, netvalue bigint, float_unit double, origin string"
)
SPLICED_COLUMNS = (*PRIMARY_COLUMNS, "turnover", "netvalue", "float_unit", "origin")

OHLC_COLUMNS = ("open", "high", "low", "close")


def fill_bar_gaps(
    primary_bars: DataFrame, vendor_bars: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return a bar for every trading day from a fund's first through its last positive close in either feed.

    `source` is `primary` where available, falling back to `vendor`. Remaining gaps are marked `carried` and
    forward-filled with the unadjusted close from `price_dt`, with zero volume and amount.
    """

    def select_valid_bars(bars: DataFrame, source: str, priority: int) -> DataFrame:
        valid_bars = bars.where((F.col("close") > 0) & calendar.is_open("dt"))
        value_exprs = (*OHLC_COLUMNS, "double(volume) AS volume", "amount")
        return valid_bars.selectExpr(
            *BAR_KEY, *value_exprs, f"'{source}' AS source", f"{priority} AS preference"
        )

    latest_vendor = latest_per_key(
        history_bars(vendor_bars, carry=["row_id"]).accepted, BAR_KEY, ["row_id"]
    )
    combined = select_valid_bars(
        current_primary_bars(primary_bars), "primary", 1
    ).union(select_valid_bars(latest_vendor, "vendor", 0))

    # A bar spans the days until the next bar. A vendor bar sorts before a same-day primary bar, so its range is empty.
    next_bar_day = F.lead("first_day").over(
        Window.partitionBy("code").orderBy("dt", "preference")
    )
    is_observed = F.col("day") == F.col("first_day")
    return (
        combined.withColumn("first_day", calendar.days_through("dt"))
        .withColumn("last_day", F.coalesce(next_bar_day - 1, "first_day"))
        .where("last_day >= first_day")
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .select(
            "code",
            calendar.day(F.col("day")).alias("dt"),
            *(
                F.when(is_observed, F.col(name)).otherwise(F.col("close")).alias(name)
                for name in OHLC_COLUMNS
            ),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in ("volume", "amount")
            ),
            F.when(is_observed, F.col("source")).otherwise("carried").alias("source"),
            F.col("dt").alias("price_dt"),
        )
    )


def history_with_units(primary_bars: DataFrame, supplement: DataFrame) -> DataFrame:
    """Inner-join current primary bars to the supplementary export and derive units outstanding from its turnover.

    If multiple export rows match a bar, the last row of the latest file is used.
    """
    keyed_rows = supplement.dropna(subset=MATCH_KEY).withColumn(
        "delivery", parse_delivery_number("file")
    )
    sort_cols = ("delivery", "file", "line_order")
    latest = latest_per_key(
        keyed_rows.select(*MATCH_KEY, *sort_cols, "turnover", "netvalue"),
        MATCH_KEY,
        sort_cols,
    )
    units = F.when(
        (F.col("volume") > 0) & is_positive("turnover"),
        F.col("volume") * 100.0 / F.col("turnover"),
    )
    derived_cols = {
        "turnover": zero_if_idle("turnover", "volume"),
        "float_unit": units,
        "origin": F.lit("history"),
    }
    return (
        current_primary_bars(primary_bars)
        .join(latest, MATCH_KEY)
        .withColumns(derived_cols)
        .select(*SPLICED_COLUMNS)
    )


def daily_with_turnover(daily_bars: DataFrame) -> DataFrame:
    """Add `turnover`, the volume as a percentage of units outstanding, to the daily API bars."""
    turnover = F.when(
        is_positive("float_unit"), F.col("volume") * 100.0 / F.col("float_unit")
    )
    derived_cols = {
        "turnover": zero_if_idle(turnover, "volume"),
        "origin": F.lit("daily"),
    }
    return daily_bars.withColumns(derived_cols).select(*SPLICED_COLUMNS)


def splice_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert whole bars by fund and date, preferring daily over history bars, then incoming over stored ones."""
    combined = stored.withColumn("is_new", F.lit(0)).unionByName(
        incoming.withColumn("is_new", F.lit(1))
    )
    prioritised = combined.withColumn(
        "preference", F.expr("IF(origin = 'daily', 2, 0) + is_new")
    )
    return latest_per_key(prioritised, BAR_KEY, ["preference"]).select(*SPLICED_COLUMNS)
