"""Extract units outstanding and net asset values from time series API responses (one code over a date range)."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.columns import map_columns
from fundmill.functions.dates import month_start
from fundmill.functions.numbers import is_finite, is_positive, nan_to_null
from fundmill.functions.text import fund_number
from fundmill.operators.latest import latest_per_key
from fundmill.operators.screening import ValidationResult, validate_rows, union_rejected
from fundmill.operators.unpacking import lists_have_equal_length, explode_lists
from fundmill.plans.bars import to_fixed_point
from fundmill.plans.funds import parse_feed_records
from fundmill.schemas import BAR_KEY
from fundmill.tasks import ensure_min_partitions

# The value arrays returned by each kind of request.
REQUEST_FIELDS = {"units_nav": ("float_unit", "netvalue"), "units": ("float_unit",)}
UNITS_NAV_FIELDS = REQUEST_FIELDS["units_nav"]
RESPONSE_ORDER = ("response_id", "position")


class History(NamedTuple):
    rows: DataFrame
    rejected: DataFrame
    failed_codes: DataFrame


def split_by_status(responses: DataFrame) -> ValidationResult:
    """Split responses into successful and failed. A failure affects only one code, so it never fails the job."""
    return validate_rows(responses, {"failed": F.expr("error_code IS DISTINCT FROM 0")})


def _explode_entries(responses: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    return explode_lists(
        ensure_min_partitions(responses), ["response_id", "code"], ["times", *fields]
    ).withColumnRenamed("times", "dt")


def explode_series(responses: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Explode successful responses into one row per date, skipping those with mismatched array lengths."""
    valid_responses = responses.where("error_code = 0").where(
        lists_have_equal_length(["times", *fields])
    )
    return _explode_entries(valid_responses, fields).withColumns(
        map_columns(nan_to_null, fields)
    )


def history(
    responses: DataFrame,
    request_kind: str,
    start: date,
    end: date,
    staged: bool = False,
) -> History:
    """Return all daily entries for `request_kind` from `start` to `end` inclusive, with NAV in fixed point."""
    fields = REQUEST_FIELDS[request_kind]
    succeeded, failed = split_by_status(
        responses.where(F.col("request_kind") == request_kind)
    )
    rejection_rules = {
        "bad_code": F.isnull(fund_number("code")),
        "uneven": ~lists_have_equal_length(["times", *fields]),
    }
    valid_responses, invalid_responses = validate_rows(succeeded, rejection_rules)
    in_range = explode_series(valid_responses, fields).where(
        F.col("dt").between(start, end)
    )
    valid_entries, invalid_entries = to_fixed_point(
        in_range, [name for name in fields if name == "netvalue"], staged
    )
    rejected = union_rejected(
        invalid_entries, invalid_responses.select("response_id", "code", "reason")
    )
    return History(
        valid_entries.select(*BAR_KEY, *fields),
        rejected,
        failed.select("code").distinct(),
    )


def requests_to_retry(responses: DataFrame) -> DataFrame:
    """Return the requests that have never succeeded, with details of their last attempt."""
    return (
        responses.groupBy("code", "request_kind", "start_dt", "end_dt")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("max_by(error_code, response_id) AS last_error"),
            F.expr("max_by(landed_at, response_id) AS last_tried_at"),
            F.expr("bool_or(error_code = 0) AS succeeded"),
        )
        .where("NOT succeeded")
        .drop("succeeded")
    )


def extract_versioned_values(responses: DataFrame) -> DataFrame:
    """Return each valid field as a struct of the `RESPONSE_ORDER` columns and `value`, per fund, date and response.

    The two value arrays are validated independently, so a missing NAV array does not discard the units.
    """

    def get_aligned_array(name: str) -> Column:
        return F.when(lists_have_equal_length(["times", name]), F.col(name)).otherwise(
            F.array()
        )

    def to_versioned_value(name: str) -> Column:
        value = F.col(name)
        return F.when(
            is_finite(value) & (value >= 0),
            F.struct(*RESPONSE_ORDER, value.alias("value")),
        )

    succeeded = (
        responses.where("error_code = 0")
        .withColumn("code", fund_number("code"))
        .where("code IS NOT NULL")
    )
    entries = _explode_entries(
        succeeded.withColumns(map_columns(get_aligned_array, UNITS_NAV_FIELDS)),
        UNITS_NAV_FIELDS,
    ).where("dt IS NOT NULL")
    versioned_values = entries.withColumns(
        map_columns(to_versioned_value, UNITS_NAV_FIELDS)
    ).select(*BAR_KEY, *UNITS_NAV_FIELDS)
    return versioned_values.where("float_unit IS NOT NULL OR netvalue IS NOT NULL")


def fold_answers(answers: DataFrame) -> DataFrame:
    """Keep the latest version of each field from `extract_versioned_values`, per fund and date.

    Nulls never overwrite earlier values, and duplicates have no effect.
    """
    return answers.groupBy(*BAR_KEY).agg(
        *(F.max(name).alias(name) for name in UNITS_NAV_FIELDS)
    )


def unwrap_values(answers: DataFrame) -> DataFrame:
    return answers.selectExpr(
        *BAR_KEY, *(f"{name}.value AS {name}" for name in UNITS_NAV_FIELDS)
    )


def current_units(responses: DataFrame) -> DataFrame:
    """Return the latest finite `float_unit` per fund number and date."""
    keyed_responses = responses.withColumn("code", fund_number("code")).where(
        "code IS NOT NULL"
    )
    entries = explode_series(keyed_responses, ("float_unit",)).where(
        F.isnotnull("dt") & is_finite("float_unit")
    )
    return latest_per_key(entries, BAR_KEY, RESPONSE_ORDER).select(
        *BAR_KEY, "float_unit"
    )


def asset_points(responses: DataFrame) -> DataFrame:
    """Return the latest entry with positive units and NAV per string code and date, with their product as `assets`."""
    is_valid = F.isnotnull("dt") & is_positive("float_unit") & is_positive("netvalue")
    latest_entries = latest_per_key(
        explode_series(responses, UNITS_NAV_FIELDS).where(is_valid),
        BAR_KEY,
        RESPONSE_ORDER,
    )
    return latest_entries.selectExpr(
        *BAR_KEY, *UNITS_NAV_FIELDS, "float_unit * netvalue AS assets"
    )


def monthly_flows(responses: DataFrame) -> DataFrame:
    """Compute monthly inflows and outflows per fund from changes in units, valued at each day's NAV."""
    previous_units = F.lag("float_unit").over(Window.partitionBy("code").orderBy("dt"))
    return (
        asset_points(responses)
        .withColumn("flow", (F.col("float_unit") - previous_units) * F.col("netvalue"))
        .groupBy("code", month_start("dt").alias("month"))
        .agg(
            F.expr("count(*) AS points"),
            F.expr("sum(greatest(0D, flow)) AS inflow"),
            F.expr("sum(greatest(0D, -flow)) AS outflow"),
            F.expr("max_by(assets, dt) AS end_assets"),
        )
    )


def assets_by_index(responses: DataFrame, fund_feed: DataFrame) -> DataFrame:
    """Return total fund assets per tracked index and date, with the largest fund's share."""
    tracked_indices = (
        parse_feed_records(fund_feed)
        .select("code", "tracking")
        .where("tracking IS NOT NULL")
        .distinct()
    )
    return (
        asset_points(responses)
        .join(tracked_indices, "code")
        .groupBy("tracking", "dt")
        .agg(
            F.expr("count(*) AS funds"),
            F.expr("sum(assets) AS assets"),
            F.expr("min_by(code, struct(-assets, code)) AS largest_code"),
            F.expr("try_divide(max(assets), sum(assets)) AS largest_share"),
        )
    )
