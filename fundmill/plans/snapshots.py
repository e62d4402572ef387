"""Convert snapshot API responses (multiple codes on one date) to fixed-point daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.columns import map_columns, first_matching_label
from fundmill.functions.numbers import (
    INT64_LIMIT,
    is_finite,
    nan_to_null,
    whole_count,
    whole_count_overflows,
    zero_if_idle,
    zero_if_missing,
)
from fundmill.functions.text import fund_number
from fundmill.operators.latest import latest_per_key
from fundmill.operators.screening import (
    ValidationResult,
    flag_invalid_rows,
    validate_rows,
)
from fundmill.operators.unpacking import lists_have_equal_length, explode_lists
from fundmill.plans.bars import FIXED_POINT_FIELDS, to_fixed_point
from fundmill.plans.universe import filter_to_universe
from fundmill.schemas import BAR_KEY, PRIMARY_BAR, SNAPSHOT_NUMBERS

LIST_COLUMNS = ("codes", *SNAPSHOT_NUMBERS)
DAILY_BAR_SCHEMA = f"{PRIMARY_BAR}, netvalue bigint, float_unit double"


def validate_responses(responses: DataFrame) -> ValidationResult:
    """Reject failed responses and those whose value arrays differ in length from `codes`."""
    return validate_rows(
        responses,
        {
            "failed": F.col("error_code") != 0,
            "uneven": ~lists_have_equal_length(LIST_COLUMNS),
        },
    )


def explode_quotes(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one unscaled quote per array position, replacing NaN with null."""
    entries = explode_lists(
        validate_responses(responses).accepted, ["response_id", "dt"], LIST_COLUMNS
    )
    quotes = entries.withColumns(map_columns(nan_to_null, SNAPSHOT_NUMBERS))
    return quotes.selectExpr(
        "response_id", "position", "dt", "codes AS code", *SNAPSHOT_NUMBERS
    )


def skipped_responses(responses: DataFrame) -> DataFrame:
    """Return one row per rejected response. Its values remain in the landed table."""
    return validate_responses(responses).rejected.select(
        "response_id", "dt", "error_code", "codes", "reason"
    )


def active_quotes(responses: DataFrame, active_funds: DataFrame) -> DataFrame:
    """Return the quotes that match `active_funds` on `dt` and string `code`."""
    return filter_to_universe(explode_quotes(responses), active_funds, BAR_KEY)


def latest_answers(quotes: DataFrame) -> DataFrame:
    """Keep the last entry of the latest response per fund and date, stripping the suffix from well-formed codes."""
    fund_code = F.when(F.isnull(fund_number("code")), F.col("code")).otherwise(
        F.substring("code", 1, 6)
    )
    return latest_per_key(
        quotes.withColumn("code", fund_code), BAR_KEY, ["response_id", "position"]
    )


def normalise_trading_activity(quotes: DataFrame) -> DataFrame:
    """Fill missing volume and amount with 0, and set the trade count to 0 on zero-volume days."""
    filled = quotes.withColumns(map_columns(zero_if_missing, ("volume", "amount")))
    return filled.withColumn(
        "trades_count", zero_if_idle("trades_count", whole_count("volume"))
    )


def quotes_to_bars(quotes: DataFrame) -> ValidationResult:
    """Convert quotes to fixed-point bars.

    Apply `latest_answers` first, so that rejecting an invalid correction does not restore the superseded quote.
    """
    overflow_checks = {
        "bad_volume": whole_count_overflows("volume", INT64_LIMIT),
        "bad_trades_count": whole_count_overflows("trades_count"),
    }
    bars, rejected = to_fixed_point(
        flag_invalid_rows(normalise_trading_activity(quotes), overflow_checks),
        FIXED_POINT_FIELDS,
    )
    converted_bars = bars.withColumns(
        map_columns(whole_count, ("volume", "trades_count"))
    )
    return ValidationResult(
        converted_bars.select(*BAR_KEY, *SNAPSHOT_NUMBERS), rejected
    )


def check_batch_publishable(responses: DataFrame) -> DataFrame:
    """Report whether each date can be published. Any failed response blocks it, even if a retry succeeded."""
    failed_codes = (
        responses.where("error_code != 0")
        .select("dt", F.explode("codes").alias("code"))
        .groupBy("dt")
        .agg(F.count_distinct("code").alias("failed_codes"))
    )
    daily_stats = responses.groupBy("dt").agg(
        F.expr("count(*) AS responses"),
        F.expr("count_if(error_code != 0) AS failed"),
        F.count_if(
            (F.col("error_code") == 0) & ~lists_have_equal_length(LIST_COLUMNS)
        ).alias("uneven"),
        F.expr(
            "min_by(error_code, response_id) FILTER (WHERE error_code != 0) AS first_error"
        ),
    )
    return daily_stats.join(failed_codes, "dt", "left").selectExpr(
        "dt",
        "responses",
        "failed",
        "uneven",
        "coalesce(failed_codes, 0) AS failed_codes",
        "first_error",
        "failed = 0 AS publishable",
    )


def find_unquoted_funds(responses: DataFrame, active_funds: DataFrame) -> DataFrame:
    """Return the `active_funds` with no finite close on each date that has responses, with the reason."""
    is_valid = (F.col("error_code") == 0) & lists_have_equal_length(["codes", "close"])
    closes = F.when(is_valid, F.col("close")).otherwise(F.array())
    quote_status = (
        explode_lists(
            responses.withColumn("close", closes),
            ["dt", "error_code"],
            ["codes", "close"],
        )
        .groupBy("dt", F.col("codes").alias("code"))
        .agg(
            F.bool_or(is_finite("close")).alias("quoted"),
            F.expr("bool_or(error_code != 0) AS failed"),
        )
    )
    reason = first_matching_label(
        {
            "request_failed": F.col("failed"),
            "no_value": ~F.col("failed"),
            "not_returned": F.isnull("failed"),
        }
    )
    expected = active_funds.join(responses.select("dt").distinct(), "dt", "left_semi")
    unquoted = expected.join(quote_status, ["dt", "code"], "left").where(
        "quoted IS NOT TRUE"
    )
    return unquoted.select("dt", "code", reason.alias("reason"))
