"""Queries that apply each column conversion to the landed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions import funds, numbers, text
from fundmill.functions.columns import any_of, map_columns
from fundmill.plans import bars, reconcile, snapshots
from fundmill.plans.funds import parse_feed_records, has_invalid_maturity
from fundmill.queries import sql
from fundmill.schemas import BAR_KEY, PRICES
from fundmill.sources.landed import LandedTables

ENTRY_KEY = ("response_id", "position")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project the API fund records to the columns used by all fund jobs."""
    return parse_feed_records(LandedTables(spark, folder).fund_feed)


PROJECT_COLUMNS_SQL = (
    f"SELECT * EXCLUDE (maturity_text), maturity_text FROM {sql.FUND_RECORDS}"
)


def replace_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the vendor's code, close and NAV to the format used to join the feeds."""
    accepted_df = reconcile.supplement_rows(
        LandedTables(spark, folder).vendor_bars
    ).accepted
    return accepted_df.select("row_id", *BAR_KEY, "close", "netvalue", "turnover")


REPLACE_COLUMNS_SQL = f"SELECT * EXCLUDE (landed_at) FROM {sql.VENDOR_SUPPLEMENT}"


def stamp_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Add the primary feed's latest date to the valid rows of the undated single-day export."""
    tables = LandedTables(spark, folder)
    accepted_df = reconcile.day_supplement_rows(
        tables.day_export, bars.last_trade_date(tables.primary_bars)
    ).accepted
    return accepted_df.select("row_id", *BAR_KEY, "close", "netvalue", "turnover")


STAMP_LITERAL_SQL = f"SELECT * FROM {sql.DAY_SUPPLEMENT}"


def classify_fund_type(spark: SparkSession, folder: str) -> DataFrame:
    """Map each type label in the fund export to its category, or null if the label is unmapped."""
    return LandedTables(spark, folder).fund_export.select(
        "row_id", "type", funds.category("type").alias("category")
    )


CLASSIFY_FUND_TYPE_SQL = (
    f"SELECT row_id, type, {sql.CATEGORY} AS category FROM fund_export"
)


def zero_idle_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Set the vendor's turnover to 0 on zero-volume days."""
    df = LandedTables(spark, folder).vendor_bars.withColumns(
        map_columns(numbers.nan_to_null, ("volume", "turnover"))
    )
    return df.select(
        "row_id", "volume", numbers.zero_if_idle("turnover", "volume").alias("turnover")
    )


ZERO_IDLE_TURNOVER_SQL = f"""
    SELECT row_id, {sql.known("volume")} AS volume, if(volume = 0, 0, {sql.known("turnover")}) AS turnover
    FROM vendor_bars"""


def zero_idle_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Set each quote's trade count to 0 where the volume is 0 or missing."""
    quotes = snapshots.explode_quotes(LandedTables(spark, folder).snapshot_responses)
    return snapshots.normalise_trading_activity(quotes).select(
        *ENTRY_KEY, "volume", "trades_count"
    )


ZERO_IDLE_TRADES_SQL = f"""
    SELECT response_id, position, coalesce(volume, 0) AS volume,
           if(trunc(coalesce(volume, 0)) = 0, 0, trades_count) AS trades_count
    FROM {sql.SNAPSHOT_QUOTES}"""


def fill_missing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing volume and traded amount in the vendor bars with 0."""
    df = LandedTables(spark, folder).vendor_bars.select("row_id", "volume", "amount")
    return df.withColumns(map_columns(numbers.zero_if_missing, ("volume", "amount")))


FILL_MISSING_ACTIVITY_SQL = f"""
    SELECT row_id, coalesce({sql.known("volume")}, 0) AS volume, coalesce({sql.known("amount")}, 0) AS amount
    FROM vendor_bars"""


def numeric_code(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the fund number from each exported code string, or return null if it has none."""
    return LandedTables(spark, folder).vendor_bars.select(
        "row_id", "code", text.fund_number("code").alias("number")
    )


NUMERIC_CODE_SQL = f"SELECT row_id, code, {sql.NUMBER} AS number FROM vendor_bars"


def _to_fixed_point_in_range(
    df: DataFrame, columns: Sequence[str], upper_bound: float
) -> DataFrame:
    overflows = any_of(
        numbers.fixed_point_overflows(name, upper_bound) for name in columns
    )
    in_range_df = df.where(~overflows.eqNullSafe(True))
    return in_range_df.withColumns(map_columns(numbers.fixed_point, columns)).select(
        "row_id", *columns
    )


def fixed_point_price(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the vendor's prices and NAV to fixed point, dropping rows outside the unsigned 32-bit range."""
    return _to_fixed_point_in_range(
        LandedTables(spark, folder).vendor_bars,
        (*PRICES, "netvalue"),
        numbers.UINT32_LIMIT,
    )


FIXED_POINT_PRICE_SQL = f"""
    SELECT row_id, {sql.select_list(sql.fixed, (*PRICES, "netvalue"))} FROM vendor_bars
    WHERE {sql.fit(*PRICES, "netvalue")}"""


def fixed_point_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the vendor's traded amount (0 if missing) to fixed point, dropping rows outside the unsigned 63-bit range."""
    filled_df = LandedTables(spark, folder).vendor_bars.withColumn(
        "amount", numbers.zero_if_missing("amount")
    )
    return _to_fixed_point_in_range(filled_df, ["amount"], numbers.INT64_LIMIT)


FIXED_POINT_AMOUNT_SQL = f"""
    SELECT row_id, coalesce({sql.fixed("amount")}, 0) AS amount FROM vendor_bars
    WHERE {sql.fit("amount")}"""


def unsigned_count(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each quote's volume and trade count to integers and flag rows where either is out of range."""
    overflows = numbers.whole_count_overflows(
        "volume", numbers.INT64_LIMIT
    ) | numbers.whole_count_overflows("trades_count")
    quotes = snapshots.explode_quotes(LandedTables(spark, folder).snapshot_responses)
    counts = quotes.select(
        *ENTRY_KEY,
        "volume",
        "trades_count",
        overflows.eqNullSafe(True).alias("overflows"),
    )
    return counts.withColumns(
        map_columns(numbers.whole_count, ("volume", "trades_count"))
    )


UNSIGNED_COUNT_SQL = f"""
    SELECT response_id, position, {sql.select_list("try_cast(trunc({}) AS BIGINT)".format, ("volume", "trades_count"))},
           NOT ({sql.fits_unsigned("trunc(q.volume)", 63)} AND {sql.fits_unsigned("trunc(q.trades_count)", 32)}) AS overflows
    FROM {sql.SNAPSHOT_QUOTES} q"""


def parse_grouped_number(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the single-day export's turnover strings, such as `1,234.56`, into numbers."""
    percent = text.decimal_number(text.strip_thousands_separators("turnover"))
    return LandedTables(spark, folder).day_export.select(
        "row_id", "turnover", percent.alias("turnover_percent")
    )


PARSE_GROUPED_NUMBER_SQL = f"SELECT row_id, turnover, {sql.TURNOVER_NUMBER} AS turnover_percent FROM day_export"


def upper_index_code(spark: SparkSession, folder: str) -> DataFrame:
    """Uppercase each record's tracked index code to match the index quotes."""
    return project_columns(spark, folder).select("code", "tracking")


UPPER_INDEX_CODE_SQL = "SELECT code, upper(tracking) AS tracking FROM fund_feed"


def total_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the management and custody fees for each fund export row, rounded to two decimal places."""
    export = LandedTables(spark, folder).fund_export
    return export.select("row_id", "code", funds.total_fees("mer", "cer").alias("fees"))


TOTAL_FEES_SQL = f"SELECT row_id, code, {sql.FEES} AS fees FROM fund_export"


def datetime_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each record's listing timestamp to a date."""
    return project_columns(spark, folder).select("code", "listdate")


DATETIME_TO_DATE_SQL = "SELECT code, listdate::DATE AS listdate FROM fund_feed"


def date_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct funds by listing year; 1899 and 1900 are the vendor's placeholders."""
    by_year = LandedTables(spark, folder).fund_feed.groupBy(
        F.year("listdate").alias("listing_year")
    )
    return by_year.agg(F.count_distinct("code").alias("funds"))


DATE_YEAR_SQL = "SELECT year(listdate)::INT AS listing_year, count(DISTINCT code) AS funds FROM fund_feed GROUP BY 1"


def parse_maturity_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each record's maturity date, flagging invalid values to distinguish them from open-ended funds."""
    is_invalid = has_invalid_maturity().alias("unreadable")
    return project_columns(spark, folder).select(
        "code", "maturity_text", "maturitydate", is_invalid
    )


PARSE_MATURITY_DATE_SQL = f"""
    SELECT code, maturity_text, maturitydate, maturity_text IS NOT NULL AND maturitydate IS NULL AS unreadable
    FROM {sql.FUND_RECORDS}"""


def date_label(spark: SparkSession, folder: str) -> DataFrame:
    """Format each fund's latest primary bar date for file names and API requests."""
    keyed_bars = LandedTables(spark, folder).primary_bars.where(bars.HAS_KEY)
    return keyed_bars.groupBy("code").agg(
        F.date_format(F.max("dt"), "yyyy-MM-dd").alias("file_label"),
        F.date_format(F.max("dt"), "yyyyMMdd").alias("request_label"),
    )


DATE_LABEL_SQL = f"""
    SELECT code, strftime(max(dt), '%Y-%m-%d') AS file_label, strftime(max(dt), '%Y%m%d') AS request_label
    FROM {sql.PRIMARY_ROWS} GROUP BY code"""
