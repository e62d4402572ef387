"""Fund reference data: master lists, deduplication and upserts, and lowest-fee fund selection."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.columns import (
    map_columns,
    first_matching_label,
    matching_labels,
)
from fundmill.functions.funds import (
    category,
    has_real_listing,
    is_listed_by,
    is_not_matured,
    is_not_money_market,
    total_fees,
)
from fundmill.functions.numbers import is_finite, nan_to_null
from fundmill.functions.text import fund_number, is_unparseable, iso_date
from fundmill.operators.latest import latest_per_key
from fundmill.operators.ordering import with_position
from fundmill.operators.screening import ValidationResult, is_flagged, validate_rows

MASTER_COLUMNS = (
    "position",
    "code",
    "name",
    "tracking",
    "type",
    "fees",
    "listdate",
    "maturitydate",
)
MERGED_FIELDS = ("name", "tracking", "type", "mer", "cer")

# Sort orders for the fund master. The tracking order puts the cheapest fund first within each index.
TRACKING_SORT_ORDER = ("tracking", "fees", "listdate")
LISTING_SORT_ORDER = ("listdate", "tracking", "fees")


def parse_feed_records(fund_feed: DataFrame) -> DataFrame:
    """Parse both dates in the API records and uppercase `tracking`, keeping the raw maturity in `maturity_text`."""
    return fund_feed.withColumns(
        {
            "tracking": F.upper("tracking"),
            "listdate": F.to_date("listdate"),
            "maturitydate": iso_date("maturitydate"),
            "maturity_text": F.col("maturitydate"),
        }
    )


def has_invalid_maturity() -> Column:
    """Return whether `maturity_text` from `parse_feed_records` is non-null (even if empty) but not a valid date."""
    return is_unparseable("maturity_text", "maturitydate")


def is_listed(as_of: date | Column) -> Column:
    """Return whether the fund was listed on or before `as_of`, excluding placeholder listing dates."""
    return has_real_listing("listdate") & is_listed_by("listdate", as_of)


def is_live(as_of: date | Column) -> Column:
    """Return whether `as_of` is between listing and maturity, inclusive. False if the maturity is unparseable."""
    return (
        is_listed(as_of)
        & is_not_matured("maturitydate", as_of)
        & ~has_invalid_maturity()
    )


def validate_codes(df: DataFrame) -> ValidationResult:
    """Convert `code` to the fund number, keeping the original as `text_code` and rejecting rows with invalid codes."""
    accepted, rejected = validate_rows(df, {"bad_code": F.isnull(fund_number("code"))})
    return ValidationResult(
        accepted.withColumns({"code": fund_number("code"), "text_code": F.col("code")}),
        rejected,
    )


def deduplicate_fund_records(fund_feed: DataFrame) -> DataFrame:
    """Keep one record per fund number, choosing the smallest `text_code` when it appears with multiple suffixes."""
    records = validate_codes(parse_feed_records(fund_feed)).accepted
    fields = (name for name in records.columns if name != "code")
    return records.groupBy("code").agg(
        *(F.expr(f"min_by({name}, text_code) AS {name}") for name in fields)
    )


def _build_fund_master(funds: DataFrame, sort_cols: tuple[str, ...]) -> DataFrame:
    enriched = funds.withColumns(
        {"type": category("type"), "fees": total_fees("mer", "cer")}
    )
    required_cols = dict.fromkeys((*MASTER_COLUMNS[1:], *sort_cols))
    return with_position(enriched.select(*required_cols), sort_cols).select(
        *MASTER_COLUMNS
    )


def master_from_export(
    export: DataFrame, as_of: date, line_order: tuple[str, ...] = ("row_id",)
) -> ValidationResult:
    """Build the fund master from exported non-money-market funds listed by `as_of`, cheapest first per index.

    Matured funds are included. Rows flagged by the reader are rejected regardless of their contents.
    """
    is_eligible = is_listed_by("listdate", as_of) & is_not_money_market("type")
    funds, rejected = validate_codes(export.where(is_eligible | is_flagged(export)))
    funds = funds.withColumn("tracking", F.upper("tracking"))
    return ValidationResult(
        _build_fund_master(funds, (*TRACKING_SORT_ORDER, "code", *line_order)), rejected
    )


def master_from_feed(listed_funds: DataFrame) -> ValidationResult:
    """Build the fund master from `parse_feed_records` output, ordered by listing date."""
    accepted, invalid_maturities = validate_rows(
        listed_funds, {"unreadable_maturitydate": has_invalid_maturity()}
    )
    funds, invalid_codes = validate_codes(accepted)
    return ValidationResult(
        _build_fund_master(funds, (*LISTING_SORT_ORDER, "text_code")),
        invalid_maturities.unionByName(invalid_codes),
    )


def live_funds_with_fees(fund_feed: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct live funds that have a tracked index and known `fees`."""
    is_complete = F.isnotnull("tracking") & is_finite("mer") & is_finite("cer")
    live_funds = (
        parse_feed_records(fund_feed)
        .where(is_complete & is_live(as_of))
        .withColumn("fees", total_fees("mer", "cer"))
    )
    return live_funds.select(
        "code", "name", "tracking", "type", "listdate", "fees"
    ).distinct()


def cheapest_fund_per_group(funds: DataFrame, group_col: str) -> DataFrame:
    """Return each group's lowest-fee fund (earliest listed on ties), with `candidates` and `highest_fees`."""
    fund = F.struct(*(name for name in funds.columns if name != group_col))
    return (
        funds.groupBy(group_col)
        .agg(
            F.min_by(fund, F.struct("fees", "listdate", "code")).alias("cheapest"),
            F.expr("count(*) AS candidates"),
            F.expr("max(fees) AS highest_fees"),
        )
        .select(group_col, "cheapest.*", "candidates", "highest_fees")
    )


def cheapest_fund_per_index(fund_feed: DataFrame, as_of: date) -> DataFrame:
    """For each tracked index, return the cheapest non-money-market fund that is live on `as_of`."""
    cheapest = cheapest_fund_per_group(
        live_funds_with_fees(fund_feed, as_of).where(is_not_money_market("type")),
        "tracking",
    )
    return cheapest.select(
        "tracking", "code", "name", "fees", "listdate", "candidates", "highest_fees"
    )


def _normalise_records(records: DataFrame) -> DataFrame:
    cleaned = records.withColumns(
        {"tracking": F.upper("tracking"), **map_columns(nan_to_null, ("mer", "cer"))}
    )
    return cleaned.select("code", *MERGED_FIELDS)


def stored_records(fund_feed: DataFrame) -> ValidationResult:
    """Deduplicate the API records and normalise them for `upsert_records`."""
    return ValidationResult(
        _normalise_records(deduplicate_fund_records(fund_feed)),
        validate_codes(fund_feed).rejected,
    )


def incoming_records(fund_export: DataFrame) -> ValidationResult:
    """Return the latest export row per fund, normalised for `upsert_records`."""
    accepted, rejected = validate_codes(fund_export)
    return ValidationResult(
        _normalise_records(latest_per_key(accepted, ["code"], ["row_id"])), rejected
    )


def upsert_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by `code`, replacing stored records in full. `action` and `changed_fields` report each outcome."""
    record = F.struct(*MERGED_FIELDS)
    joined = stored.select("code", record.alias("old")).join(
        incoming.select("code", record.alias("new")), "code", "full"
    )
    changed_fields = matching_labels(
        {
            name: F.expr(f"old.{name} IS DISTINCT FROM new.{name}")
            for name in MERGED_FIELDS
        }
    )
    action = first_matching_label(
        {
            "inserted": F.isnull("old"),
            "kept": F.isnull("new"),
            "updated": F.size("changed") > 0,
            "unchanged": F.lit(True),
        }
    )
    compared = joined.withColumns(
        {"changed": changed_fields, "record": F.coalesce("new", "old")}
    )
    return compared.withColumn("action", action).selectExpr(
        "code",
        "record.*",
        "action",
        "IF(action = 'updated', array_join(changed, ','), NULL) AS changed_fields",
    )
