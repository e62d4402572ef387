"""Reconcile the primary and vendor feeds: join matching bars and report mismatches.

The close is part of the join key: a bar is enriched from the other feed only if both report the same price.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.columns import map_columns, first_matching_label
from fundmill.functions.numbers import (
    fixed_point,
    nan_to_null,
    whole_count,
    zero_if_idle,
    zero_if_missing,
)
from fundmill.functions.text import (
    decimal_number,
    is_unparseable,
    strip_thousands_separators,
)
from fundmill.operators.joins import salted_join
from fundmill.operators.screening import ValidationResult, flag_invalid_rows, is_flagged
from fundmill.plans.bars import (
    current_primary_bars,
    current_vendor_bars,
    to_fixed_point,
)
from fundmill.schemas import (
    BAR_KEY,
    HISTORY_NUMBERS,
    PRICES,
    PRIMARY_COLUMNS,
    PRIMARY_VALUES,
)

MATCH_KEY = ["code", "dt", "close"]
MATCH_KEY_SCHEMA = "code bigint, dt date, close bigint"
COMPARED_FIELDS = (*PRICES, "volume", "amount")


def supplement_rows(lines: DataFrame, staged: bool = False) -> ValidationResult:
    """Prepare vendor lines for the join by converting `close` and `netvalue` to fixed point."""
    accepted, rejected = to_fixed_point(lines, ("close", "netvalue"), staged)
    return ValidationResult(
        accepted.withColumn("turnover", nan_to_null("turnover")), rejected
    )


def day_supplement_rows(export: DataFrame, day: date | None) -> ValidationResult:
    """Prepare the undated single-day export for the join. Footers and unquoted funds have no close and are dropped.

    Lines flagged by the reader are rejected, whether or not they appear to have a close.
    """
    turnover = strip_thousands_separators("turnover")
    quoted = export.where(F.isnotnull(nan_to_null("close")) | is_flagged(export))
    flagged = flag_invalid_rows(
        quoted,
        {"unreadable_turnover": is_unparseable(turnover, decimal_number(turnover))},
    )
    accepted, rejected = to_fixed_point(flagged, ("close", "netvalue"))
    supplement = accepted.withColumns(
        {"turnover": decimal_number(turnover), "dt": F.lit(day).cast("date")}
    )
    return ValidationResult(supplement, rejected)


def join_supplement_on_close(
    primary_bars: DataFrame, supplement: DataFrame
) -> DataFrame:
    """Inner join primary bars to the supplement on code, date and close, adding `turnover` and `netvalue`.

    Null keys never match, and duplicate keys produce one row per matching pair.
    """
    supplement_values = supplement.select(*MATCH_KEY, "turnover", "netvalue")
    matched = salted_join(
        primary_bars.select(*PRIMARY_COLUMNS), supplement_values, MATCH_KEY
    )
    return matched.select(*PRIMARY_COLUMNS, "turnover", "netvalue")


def reconciled_history(primary_bars: DataFrame, supplement: DataFrame) -> DataFrame:
    """Apply `join_supplement_on_close` and zero the stale turnover that history exports show on days without trades."""
    return join_supplement_on_close(primary_bars, supplement).withColumn(
        "turnover", zero_if_idle("turnover", "volume")
    )


def join_feed_histories(
    vendor_history: DataFrame,
    primary_bars: DataFrame,
    samples: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join both feeds, keeping all fields. Primary columns with conflicting names get a `_right` suffix.

    Passing `samples` of the vendor and primary keys (see `salted_join`) avoids an extra scan of each feed.
    """
    value_cols = [name for name in PRIMARY_VALUES if name not in MATCH_KEY]
    aliases = [
        f"{name}_right" if name in HISTORY_NUMBERS else name for name in value_cols
    ]
    primary = primary_bars.select(*MATCH_KEY, *value_cols).toDF(*MATCH_KEY, *aliases)
    return salted_join(vendor_history, primary, MATCH_KEY, samples=samples).select(
        *vendor_history.columns, *aliases
    )


def _join_current_bars(vendor_bars: DataFrame, primary_bars: DataFrame) -> DataFrame:
    """Full outer join both feeds' current bars on fund and date. The join reuses its inputs' partitioning."""

    def prefix_columns(bars: DataFrame, feed: str) -> DataFrame:
        return bars.selectExpr(
            *BAR_KEY,
            *(f"{name} AS {feed}_{name}" for name in ("row_id", *COMPARED_FIELDS)),
        )

    vendor = prefix_columns(current_vendor_bars(vendor_bars), "vendor")
    return vendor.join(
        prefix_columns(current_primary_bars(primary_bars), "primary"),
        list(BAR_KEY),
        "full",
    )


def reconcile_breaks(vendor_bars: DataFrame, primary_bars: DataFrame) -> DataFrame:
    """Return the (fund, date) pairs dropped by the join on close, with the reason for each mismatch."""
    reasons = {
        "vendor_only": F.isnull("primary_row_id"),
        "primary_only": F.isnull("vendor_row_id"),
        "null_close": F.isnull("vendor_close") | F.isnull("primary_close"),
        "close_differs": ~F.equal_null(fixed_point("vendor_close"), "primary_close"),
    }
    return (
        _join_current_bars(vendor_bars, primary_bars)
        .withColumn("vendor_close", nan_to_null("vendor_close"))
        .select(
            *BAR_KEY,
            first_matching_label(reasons).alias("reason"),
            "vendor_close",
            "primary_close",
        )
        .where("reason IS NOT NULL")
    )


def agreement_by_day(vendor_bars: DataFrame, primary_bars: DataFrame) -> DataFrame:
    """Return daily fund counts per feed and match counts per field, compared in fixed point."""
    vendor_values = {
        **map_columns(lambda name: fixed_point(f"vendor_{name}"), PRICES),
        "volume": whole_count(zero_if_missing("vendor_volume")),
        "amount": fixed_point(zero_if_missing("vendor_amount")),
    }
    joined = _join_current_bars(vendor_bars, primary_bars).withColumns(vendor_values)
    return joined.groupBy("dt").agg(
        F.expr("count(vendor_row_id) AS vendor_funds"),
        F.expr("count(primary_row_id) AS primary_funds"),
        F.expr("count(vendor_row_id, primary_row_id) AS common_funds"),
        *(
            F.expr(
                f"count_if(vendor_row_id IS NOT NULL AND {name} = primary_{name}) AS {name}_equal"
            )
            for name in COMPARED_FIELDS
        ),
    )
