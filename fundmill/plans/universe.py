"""Point-in-time and historical views of sector membership and the active fund universe."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.funds import is_not_money_market
from fundmill.operators.calendar import TradingCalendar
from fundmill.operators.screening import ValidationResult, validate_rows
from fundmill.plans.funds import (
    parse_feed_records,
    has_invalid_maturity,
    is_listed,
    is_live,
)

ALL_FUNDS = "etf_all"
NON_MONEY_FUNDS = "etf_non_money"


def sector_codes(members: DataFrame, sector: str, day: date | None = None) -> DataFrame:
    """Return the distinct codes in a sector on `day`, or across all dates if `day` is omitted."""
    sector_members = members.where(F.col("sector_id") == sector)
    return (
        (sector_members.where(F.col("dt") == day) if day else sector_members)
        .select("code")
        .distinct()
    )


def filter_to_universe(
    df: DataFrame, universe: DataFrame, key_cols: Sequence[str] = ("code",)
) -> DataFrame:
    """Keep rows with an exact `key_cols` match in `universe`. A semi join avoids collecting it to the driver."""
    return df.join(universe, list(key_cols), "left_semi").select(df.columns)


def member_records(
    members: DataFrame, fund_feed: DataFrame, sector: str, day: date | None
) -> DataFrame:
    """Return the output of `parse_feed_records` for a sector's members."""
    return filter_to_universe(
        parse_feed_records(fund_feed), sector_codes(members, sector, day)
    )


def listed_members(
    members: DataFrame, fund_feed: DataFrame, day: date, sector: str = ALL_FUNDS
) -> DataFrame:
    """Return records for the sector's non-money-market funds listed by `day`, including matured funds."""
    return member_records(members, fund_feed, sector, day).where(
        is_not_money_market("type") & is_listed(day)
    )


def _is_active(day: date | Column) -> Column:
    return is_not_money_market("type") & is_live(day)


def active_universe(
    members: DataFrame, fund_feed: DataFrame, day: date, sector: str = ALL_FUNDS
) -> ValidationResult:
    """Return the sector's live non-money-market funds, rejecting records with an unparseable maturity date."""
    records = member_records(members, fund_feed, sector, day)
    accepted, rejected = validate_rows(
        records, {"unreadable_maturitydate": has_invalid_maturity()}
    )
    active_funds = accepted.where(_is_active(day)).select(
        "code", "type", "listdate", "maturitydate"
    )
    return ValidationResult(active_funds.distinct(), rejected)


def _sector_snapshots(members: DataFrame, sector: str) -> DataFrame:
    return members.where(F.col("sector_id") == sector).distinct()


def _fund_lifetimes(fund_feed: DataFrame) -> DataFrame:
    return (
        parse_feed_records(fund_feed)
        .select("code", "type", "listdate", "maturitydate", "maturity_text")
        .distinct()
    )


def active_by_list_date(
    members: DataFrame, fund_feed: DataFrame, sector: str = ALL_FUNDS
) -> DataFrame:
    """Return the active universe as (`dt`, `code`) rows for each of the sector's snapshot dates."""
    sector_funds = _sector_snapshots(members, sector).join(
        _fund_lifetimes(fund_feed), "code"
    )
    return sector_funds.where(_is_active(F.col("dt"))).select("dt", "code")


def active_history(
    members: DataFrame,
    fund_feed: DataFrame,
    calendar: TradingCalendar,
    sector: str = ALL_FUNDS,
) -> DataFrame:
    """Return the active universe for every trading day, using the latest membership snapshot as of that day."""
    snapshots = _sector_snapshots(members, sector)
    last_day = F.coalesce(calendar.days_before("next_dt"), F.lit(len(calendar)))
    effective_ranges = (
        _list_dates(snapshots)
        .select(
            "dt",
            (calendar.days_before("dt") + 1).alias("first_day"),
            last_day.alias("last_day"),
        )
        .where("first_day <= last_day")
    )
    # Explode snapshots after both joins, so the daily rows are never shuffled.
    return (
        snapshots.join(effective_ranges, "dt")
        .join(_fund_lifetimes(fund_feed), "code")
        .withColumnRenamed("dt", "list_dt")
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .withColumn("dt", calendar.day(F.col("day")))
        .where(_is_active(F.col("dt")))
        .select("dt", "code", "list_dt")
    )


def _list_dates(members: DataFrame) -> DataFrame:
    """Return each sector's snapshot dates with their sequence number (`list_number`) and `next_dt`."""
    window = Window.partitionBy("sector_id").orderBy("dt")
    dates = members.select("sector_id", "dt").distinct()
    return dates.withColumns(
        {
            "list_number": F.row_number().over(window),
            "next_dt": F.lead("dt").over(window),
        }
    )


def membership_intervals(members: DataFrame) -> DataFrame:
    """Return one row per run of consecutive sector snapshots containing a code (gaps and islands)."""
    numbered = members.distinct().join(_list_dates(members), ["sector_id", "dt"])
    island_id = F.col("list_number") - F.row_number().over(
        Window.partitionBy("sector_id", "code").orderBy("dt")
    )
    return (
        numbered.withColumn("lists_missed", island_id)
        .groupBy("sector_id", "code", "lists_missed")
        .agg(
            F.expr("min(dt) AS first_dt"),
            F.expr("max(dt) AS last_dt"),
            F.expr("max_by(next_dt, dt) AS left_dt"),
            F.expr("count(*) AS lists"),
        )
        .drop("lists_missed")
    )
