"""Daily bars from the primary and vendor feeds: fixed-point conversion and deduplication by fund and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fundmill.functions.columns import any_of, map_columns
from fundmill.functions.dates import month_start
from fundmill.functions.numbers import (
    UINT32_LIMIT,
    INT64_LIMIT,
    exact_sum,
    fixed_point,
    fixed_point_overflows,
    nan_to_null,
    zero_if_missing,
)
from fundmill.functions.text import parse_delivery_number, fund_number
from fundmill.operators.latest import latest_per_key
from fundmill.operators.screening import (
    ValidationResult,
    is_flagged,
    validate_rows,
    union_rejected,
)
from fundmill.schemas import BAR_KEY, HISTORY_NUMBERS, PRICES, PRIMARY_COLUMNS

FIXED_POINT_FIELDS = (*PRICES, "amount", "netvalue")
STORED_VENDOR_VALUES = ("close", "volume", "amount", "turnover", "netvalue")
HAS_KEY = "code IS NOT NULL AND dt IS NOT NULL"


def invalid_field_conditions(fields: Sequence[str]) -> dict[str, Column]:
    """Map `code` and each raw field to a condition that is true if it cannot be converted to an unsigned integer."""
    overflows = {
        name: fixed_point_overflows(
            name, INT64_LIMIT if name == "amount" else UINT32_LIMIT
        )
        for name in fields
    }
    return {"code": F.isnull(fund_number("code")), **overflows}


def to_fixed_point(
    rows: DataFrame,
    fields: Sequence[str],
    staged: bool = False,
    tally: Observation | None = None,
) -> ValidationResult:
    """Convert `code` to the fund number and `fields` to fixed point, rejecting rows that fail conversion."""
    reject_rules = {
        f"bad_{name}": is_invalid
        for name, is_invalid in invalid_field_conditions(fields).items()
    }
    accepted, rejected = validate_rows(rows, reject_rules, staged, tally)
    return ValidationResult(
        accepted.withColumns(
            {"code": fund_number("code"), **map_columns(fixed_point, fields)}
        ),
        rejected,
    )


def history_bars(
    raw_history: DataFrame,
    staged: bool = False,
    carry: Sequence[str] = (),
    tally: Observation | None = None,
) -> ValidationResult:
    """Convert each vendor history row to a fixed-point bar, keeping duplicates. Volume stays a double."""
    bars, rejected = to_fixed_point(raw_history, FIXED_POINT_FIELDS, staged, tally)
    activity_cols = {
        "volume": zero_if_missing("volume"),
        "amount": F.coalesce("amount", F.lit(0)),
        "turnover": nan_to_null("turnover"),
    }
    return ValidationResult(
        bars.withColumns(activity_cols).select(*BAR_KEY, *HISTORY_NUMBERS, *carry),
        rejected,
    )


def rejected_or_sampled(raw_history: DataFrame, fraction: float) -> DataFrame:
    """Return all rows that `history_bars` rejects, plus a random `fraction` of the valid rows."""
    is_rejected = is_flagged(raw_history) | any_of(
        invalid_field_conditions(FIXED_POINT_FIELDS).values()
    )
    return raw_history.where(is_rejected | (F.rand(seed=0) < fraction))


def keyed_vendor_rows(vendor_bars: DataFrame) -> DataFrame:
    """Return the vendor rows that have a valid code and date, with `code` converted to the fund number."""
    return vendor_bars.withColumn("code", fund_number("code")).where(HAS_KEY)


def unkeyed_vendor_rows(vendor_bars: DataFrame) -> DataFrame:
    """Return the rows that `keyed_vendor_rows` filters out, with the rejection reason."""
    return validate_rows(
        vendor_bars,
        {"bad_code": F.isnull(fund_number("code")), "no_date": F.isnull("dt")},
    ).rejected


def current_vendor_bars(vendor_bars: DataFrame) -> DataFrame:
    """Return the latest vendor bar per fund and date, unscaled."""
    rows = keyed_vendor_rows(vendor_bars).select(*BAR_KEY, "row_id", *HISTORY_NUMBERS)
    return latest_per_key(rows, BAR_KEY, ["row_id"])


def current_primary_bars(primary_bars: DataFrame) -> DataFrame:
    """Return the latest primary bar per fund and date."""
    return latest_per_key(
        primary_bars.where(HAS_KEY).select("row_id", *PRIMARY_COLUMNS),
        BAR_KEY,
        ["row_id"],
    )


def to_vendor_deliveries(vendor_bars: DataFrame) -> DataFrame:
    """Convert keyed vendor rows to the input schema of `fold_deliveries`, each with a delivery count of 1."""
    rows = keyed_vendor_rows(vendor_bars).withColumns(
        map_columns(nan_to_null, STORED_VENDOR_VALUES)
    )
    return rows.selectExpr(
        *BAR_KEY, "row_id", *STORED_VENDOR_VALUES, "1L AS deliveries"
    )


def fold_deliveries(rows: DataFrame) -> DataFrame:
    """Keep the latest row per key and sum the key's `deliveries`. Applying this incrementally gives the same result."""
    latest = latest_per_key(
        rows, BAR_KEY, ["row_id"], F.sum("deliveries").alias("total")
    )
    return latest.drop("deliveries").withColumnRenamed("total", "deliveries")


def last_trade_date(bars: DataFrame) -> date | None:
    """Return the latest date across all funds, regardless of row order."""
    return bars.agg(F.max("dt")).first()[0]


def to_signed_archive_bars(records: DataFrame) -> ValidationResult:
    """Cast the `volume` and `amount` of archive records to bigint, rejecting rows that would overflow."""
    unsigned_cols = ("volume", "amount")
    accepted, rejected = validate_rows(
        records, {f"bad_{name}": F.col(name) > 2**63 - 1 for name in unsigned_cols}
    )
    return ValidationResult(
        accepted.withColumns(
            map_columns(lambda name: F.col(name).try_cast("bigint"), unsigned_cols)
        ),
        rejected,
    )


def history_candidates(archive: DataFrame, primary_bars: DataFrame) -> ValidationResult:
    """Union the archive records, including their `file` and `position`, with the landed primary bars."""
    signed_bars, overflow_rows = to_signed_archive_bars(archive)
    archived = signed_bars.withColumns(
        {"origin": F.lit("archive"), "delivery": parse_delivery_number("file")}
    )
    current = primary_bars.selectExpr(
        *PRIMARY_COLUMNS, "'current' AS origin", "row_id AS delivery"
    )
    combined = current.unionByName(archived, allowMissingColumns=True)
    accepted, null_key_rows = validate_rows(combined, {"no_key": ~F.expr(HAS_KEY)})
    return ValidationResult(accepted, union_rejected(overflow_rows, null_key_rows))


def consolidated_history(candidates: DataFrame) -> DataFrame:
    """Deduplicate by fund and date, preferring landed bars over archived ones, then the latest delivery."""
    prioritised = candidates.withColumn("is_current", F.col("origin") == "current")
    deduplicated = latest_per_key(
        prioritised, BAR_KEY, ["is_current", "delivery", "file", "position"]
    )
    return deduplicated.select(*PRIMARY_COLUMNS, "origin")


def monthly_bars(primary_bars: DataFrame) -> DataFrame:
    """Aggregate each fund's bars by calendar month. Values remain unadjusted and in fixed point."""
    return (
        current_primary_bars(primary_bars)
        .groupBy("code", month_start("dt").alias("month"))
        .agg(
            F.expr("min_by(open, dt) FILTER (WHERE open IS NOT NULL) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, dt) FILTER (WHERE close IS NOT NULL) AS close"),
            exact_sum("volume").alias("volume"),
            exact_sum("amount").alias("amount"),
            F.expr("count(*) AS bars"),
            F.expr("count_if(volume > 0) AS traded_days"),
        )
    )
