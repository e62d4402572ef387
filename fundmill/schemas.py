"""Column lists and explicit schemas for the landed tables and interchange files."""

from pyspark.sql import DataFrame

PRICES = ("preclose", "open", "high", "low", "close")
BAR_KEY = ("code", "dt")

HISTORY_NUMBERS = (*PRICES, "volume", "amount", "turnover", "netvalue")
PRIMARY_VALUES = (*PRICES, "volume", "amount", "trades_count", "adjfactor")
PRIMARY_COLUMNS = (*BAR_KEY, *PRIMARY_VALUES)
SNAPSHOT_NUMBERS = (*PRIMARY_VALUES, "netvalue", "float_unit")


def schema_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()


def columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    """Return the DDL for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


HISTORY_BAR = f"code bigint, dt date, {columns_ddl(PRICES, 'bigint')}, volume double, amount bigint, turnover double, netvalue bigint"

PRIMARY_BAR = (
    f"code bigint, dt date, {columns_ddl(PRICES, 'bigint')}, volume bigint, amount bigint, "
    "trades_count bigint, adjfactor double"
)

# decimal(20,0) covers the full uint64 range, so values that overflow bigint can be reported unchanged.
ARCHIVED_BAR = (
    f"code bigint, dt date, {columns_ddl(PRICES, 'bigint')}, volume decimal(20,0), amount decimal(20,0), "
    "trades_count bigint, adjfactor double"
)

INDEX_QUOTE = "index_code string, dt date, close double"

VENDOR_BARS = (
    f"row_id bigint, code string, name string, dt date, {columns_ddl(HISTORY_NUMBERS, 'double')}, "
    "file_name string, landed_at timestamp"
)
PRIMARY_BARS = f"row_id bigint, {PRIMARY_BAR}, landed_at timestamp"
EXPORT_FILES = "file_id bigint, folder string, file_name string, content binary, landed_at timestamp"
ARROW_FILES = "file_id bigint, file_name string, content binary, landed_at timestamp"
DAY_EXPORT = "row_id bigint, code string, name string, close double, turnover string, netvalue double"
FUND_EXPORT = (
    "row_id bigint, code string, name string, tracking string, type string, mer double, cer double, "
    "listdate date, maturitydate date"
)
FUND_FEED = (
    "code string, name string, tracking string, type string, mer double, cer double, "
    "listdate timestamp_ntz, maturitydate string"
)
SECTOR_MEMBERS = "sector_id string, dt date, code string"
SNAPSHOT_RESPONSES = (
    "response_id bigint, dt date, error_code int, codes array<string>, "
    f"{columns_ddl(SNAPSHOT_NUMBERS, 'array<double>')}, landed_at timestamp"
)
SERIES_RESPONSES = (
    "response_id bigint, code string, request_kind string, start_dt date, end_dt date, error_code int, "
    "times array<date>, float_unit array<double>, netvalue array<double>, landed_at timestamp"
)
INDEX_QUOTES = f"row_id bigint, {INDEX_QUOTE}, landed_at timestamp"
TRADING_DAYS = "dt date"
