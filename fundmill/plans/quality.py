"""Data quality reports for landed data: invalid values, duplicates, restatements and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.columns import (
    any_of,
    map_columns,
    first_matching_label,
    matching_labels,
)
from fundmill.functions.dates import utc_date
from fundmill.functions.funds import has_real_listing
from fundmill.functions.numbers import is_finite, is_positive, nan_to_null
from fundmill.functions.statistics import has_variation
from fundmill.functions.text import fund_number
from fundmill.operators.calendar import TradingCalendar
from fundmill.operators.latest import latest_per_key
from fundmill.operators.ordering import with_previous
from fundmill.plans.bars import (
    HAS_KEY,
    FIXED_POINT_FIELDS,
    current_primary_bars,
    keyed_vendor_rows,
    invalid_field_conditions,
)
from fundmill.plans.funds import deduplicate_fund_records
from fundmill.plans.indices import QUOTE_KEY
from fundmill.schemas import BAR_KEY, PRIMARY_VALUES
from fundmill.sources.csv_lines import split_contents
from fundmill.sources.supplement import parse_supplement, split_lines

# Validation rules for primary bars: rule name -> SQL predicate that matches violations.
BAR_RULES = {
    "missing_key": "code IS NULL OR dt IS NULL",
    "missing_close": "close IS NULL",
    "price_not_positive": "least(preclose, open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "low <= high AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)",
    "activity_mismatch": "(volume = 0 AND amount > 0) OR (amount = 0 AND volume > 0)",
}

RESTATED_FIELDS = ("close", "netvalue")


def audit_export_files(files: DataFrame) -> DataFrame:
    """Report whether each supplement file's `content` has the required columns and how many lines parse."""
    parsed = parse_supplement(split_lines(split_contents(files)))
    fund = F.when(F.expr("reason IS NULL AND dt IS NOT NULL"), fund_number("code"))
    return (
        parsed.withColumn("fund", fund)
        .groupBy("file_id", "status")
        .agg(
            F.expr("count(line_number) AS data_lines"),
            F.expr("count(fund) AS readable_lines"),
            F.expr("count(DISTINCT fund) AS funds"),
            F.expr("min(dt) FILTER (WHERE fund IS NOT NULL) AS first_dt"),
            F.expr("max(dt) FILTER (WHERE fund IS NOT NULL) AS last_dt"),
        )
    )


def find_invalid_vendor_rows(vendor_bars: DataFrame) -> DataFrame:
    """Return raw rows that cannot be converted to fixed-point bars, with their invalid `fields`."""
    invalid_conditions = invalid_field_conditions(FIXED_POINT_FIELDS)
    return vendor_bars.where(any_of(invalid_conditions.values())).withColumn(
        "fields", matching_labels(invalid_conditions)
    )


def find_restatements(vendor_bars: DataFrame) -> DataFrame:
    """Return each change in close or NAV between consecutive deliveries for the same fund and date."""
    rows = keyed_vendor_rows(vendor_bars).withColumns(
        map_columns(nan_to_null, RESTATED_FIELDS)
    )
    rows = rows.select(*BAR_KEY, "row_id", "landed_at", *RESTATED_FIELDS)
    # Restatements are rare, so find the affected keys first with an aggregation that needs no sort.
    has_changes = any_of(
        has_variation(name) | has_variation(F.isnull(name)) for name in RESTATED_FIELDS
    )
    restated_keys = (
        rows.groupBy(*BAR_KEY).agg(has_changes.alias("differs")).where("differs")
    )
    versions = with_previous(
        rows.join(restated_keys, list(BAR_KEY), "left_semi"),
        BAR_KEY,
        "row_id",
        RESTATED_FIELDS,
    )
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in RESTATED_FIELDS
    )
    return (
        versions.where("previous IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(RESTATED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
        .select("row_id", "field", *BAR_KEY, "old_value", "new_value", "landed_at")
    )


def find_duplicate_keys(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Return duplicate non-null keys, with a count of distinct closes to identify conflicts."""
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS copies"),
            F.count_distinct(nan_to_null("close")).alias("distinct_closes"),
            F.expr("max(row_id) AS last_row_id"),
        )
        .where("copies > 1")
    )


def duplicate_key_report(
    vendor_bars: DataFrame, primary_bars: DataFrame, index_quotes: DataFrame
) -> DataFrame:
    """Union the results of `find_duplicate_keys` for all three feeds."""

    def build_feed_report(feed: str, df: DataFrame, series_expr: str) -> DataFrame:
        duplicates = find_duplicate_keys(
            df.withColumn("series", F.expr(series_expr)), ("series", "dt")
        )
        return duplicates.selectExpr(
            f"'{feed}' AS feed", "string(series) AS series", "* EXCEPT (series)"
        )

    return (
        build_feed_report("vendor", vendor_bars, "left(code, 6)")
        .unionByName(build_feed_report("primary", primary_bars, "code"))
        .unionByName(build_feed_report("index", index_quotes, "index_code"))
    )


def find_archive_conflicts(archive: DataFrame, primary_bars: DataFrame) -> DataFrame:
    """Return each field that differs between an archive record and the current landed bar that would replace it."""

    def pack_values(bars: DataFrame, struct_name: str, *extra_cols: str) -> DataFrame:
        return bars.select(
            *extra_cols, *BAR_KEY, F.struct(*PRIMARY_VALUES).alias(struct_name)
        )

    landed = pack_values(current_primary_bars(primary_bars), "landed")
    stack_args = ", ".join(
        f"'{name}', archived.{name} <=> landed.{name}, double(archived.{name}), double(landed.{name})"
        for name in PRIMARY_VALUES
    )
    return (
        pack_values(archive, "archived", "file", "position")
        .join(landed, list(BAR_KEY))
        .selectExpr(
            "*",
            f"stack({len(PRIMARY_VALUES)}, {stack_args}) AS (field, same, archived_value, landed_value)",
        )
        .where("NOT same")
        .select("file", "position", *BAR_KEY, "field", "archived_value", "landed_value")
    )


def _union_feeds(vendor_bars: DataFrame, primary_bars: DataFrame) -> DataFrame:
    vendor = keyed_vendor_rows(vendor_bars).selectExpr(
        "'vendor' AS feed", *BAR_KEY, "landed_at"
    )
    return vendor.unionByName(
        primary_bars.where(HAS_KEY).selectExpr(
            "'primary' AS feed", *BAR_KEY, "landed_at"
        )
    )


def delivery_delays(
    vendor_bars: DataFrame, primary_bars: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Count (fund, date) pairs by feed and by the delay of their first arrival, in trading days."""
    first_arrivals = (
        _union_feeds(vendor_bars, primary_bars)
        .groupBy("feed", *BAR_KEY)
        .agg(utc_date(F.min("landed_at")).alias("arrived"))
    )
    days_late = calendar.days_through("arrived") - calendar.days_through("dt")
    return first_arrivals.groupBy("feed", days_late.alias("days_late")).agg(
        F.count("*").alias("fund_days")
    )


def find_rule_violations(primary_bars: DataFrame) -> DataFrame:
    """Check every delivered bar against `BAR_RULES` and return one row per violation."""
    violations = {rule: F.expr(condition) for rule, condition in BAR_RULES.items()}
    invalid_bars = primary_bars.where(any_of(violations.values()))
    return invalid_bars.select(
        "row_id", F.explode(matching_labels(violations)).alias("rule"), *BAR_KEY
    )


def _distinct_bar_keys(primary_bars: DataFrame) -> DataFrame:
    return primary_bars.where(HAS_KEY).select(*BAR_KEY).distinct()


def last_trade_dates(
    vendor_bars: DataFrame, primary_bars: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return each fund's latest date per feed and its lag in trading days behind that feed's latest date."""
    fund_last_dates = (
        _union_feeds(vendor_bars, primary_bars)
        .groupBy("feed", "code")
        .agg(F.max("dt").alias("last_dt"))
    )
    feed_last_dates = fund_last_dates.groupBy("feed").agg(
        F.max("last_dt").alias("feed_last_dt")
    )
    days_behind = calendar.days_through("feed_last_dt") - calendar.days_through(
        "last_dt"
    )
    return fund_last_dates.join(F.broadcast(feed_last_dates), "feed").withColumn(
        "days_behind", days_behind
    )


def find_missing_bar_gaps(
    primary_bars: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Find ranges of missing trading days in each fund's history by comparing consecutive bars."""
    fund_window = Window.partitionBy("code").orderBy("dt")
    # A bar on a non-trading day can start or end a history, but does not split a gap.
    is_first_or_last = F.isnull(F.lag("dt").over(fund_window)) | F.isnull(
        F.lead("dt").over(fund_window)
    )
    days = (
        _distinct_bar_keys(primary_bars)
        .withColumn("counts", calendar.is_open("dt") | is_first_or_last)
        .where("counts")
    )
    gaps = days.withColumn("next_dt", F.lead("dt").over(fund_window)).withColumns(
        {
            "first_day": calendar.days_through("dt") + 1,
            "last_day": calendar.days_before("next_dt"),
        }
    )
    return gaps.where("first_day <= last_day").select(
        "code",
        calendar.day(F.col("first_day")).alias("first_dt"),
        calendar.day(F.col("last_day")).alias("last_dt"),
        F.expr("last_day - first_day + 1 AS missing_days"),
    )


def find_preclose_breaks(
    primary_bars: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Find `preclose` mismatches with the previous trading day's close, classified by adjustment factor change."""
    preceding_window = (
        Window.partitionBy("code")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trading_day_bar = F.when(
        calendar.is_open("dt"), F.struct("dt", "close", "adjfactor")
    )
    has_valid_factors = is_positive("adjfactor") & is_positive("earlier.adjfactor")
    kind = first_matching_label(
        {
            "unknown": F.isnull("factor_ratio"),
            "unexplained": F.expr("adjfactor = earlier.adjfactor"),
            "adjustment": F.lit(True),
        }
    )
    return (
        current_primary_bars(primary_bars)
        .withColumn(
            "earlier", F.last(trading_day_bar, ignorenulls=True).over(preceding_window)
        )
        .where(F.col("earlier.dt") == calendar.day(calendar.days_before("dt")))
        .where("preclose != earlier.close")
        .withColumn(
            "factor_ratio",
            F.when(has_valid_factors, F.try_divide("adjfactor", "earlier.adjfactor")),
        )
        .select(
            *BAR_KEY,
            "preclose",
            F.expr("earlier.close AS previous_close"),
            "factor_ratio",
            kind.alias("kind"),
        )
    )


def find_bars_outside_listing(
    primary_bars: DataFrame, fund_feed: DataFrame
) -> DataFrame:
    """Summarise, by fund and reason, the bars whose fund is unknown or was not listed on that date."""
    reason = first_matching_label(
        {
            "unknown_fund": F.isnull("text_code"),
            "never_listed": F.isnull("listdate") | ~has_real_listing("listdate"),
            "before_listing": F.expr("dt < listdate"),
            "after_maturity": F.expr("dt > maturitydate"),
        }
    )
    return (
        _distinct_bar_keys(primary_bars)
        .join(deduplicate_fund_records(fund_feed), "code", "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .groupBy("code", "reason")
        .agg(
            F.expr("count(*) AS bar_days"),
            F.expr("min(dt) AS first_dt"),
            F.expr("max(dt) AS last_dt"),
        )
    )


def index_series_quality(
    index_quotes: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Report the gaps, duplicates and unchanged closes that distort each index's correlations."""
    quotes = index_quotes.where("index_code IS NOT NULL").select(
        *QUOTE_KEY, "row_id", "close"
    )
    is_valid = F.isnotnull("dt") & is_finite("close")
    expected_days = F.coalesce(
        calendar.days_through(F.max("dt")) - calendar.days_before(F.min("dt")), F.lit(0)
    )
    return (
        latest_per_key(quotes, QUOTE_KEY, ["row_id"], F.expr("count(*) AS deliveries"))
        .withColumns({name: F.when(is_valid, F.col(name)) for name in ("dt", "close")})
        .withColumn(
            "previous",
            F.lag("close").over(Window.partitionBy("index_code").orderBy("dt")),
        )
        .groupBy("index_code")
        .agg(
            F.expr("sum(deliveries) AS quote_rows"),
            F.expr("count(close) AS closes"),
            F.expr("min(dt) AS first_dt"),
            F.expr("max(dt) AS last_dt"),
            (expected_days - F.count_if(calendar.is_open("dt"))).alias("missing_days"),
            F.expr("count_if(close = previous) AS unchanged_closes"),
            F.expr("count_if(close <= 0) AS nonpositive_closes"),
            F.expr("count(close) >= 2 AND min(close) = max(close) AS is_flat"),
        )
    )
