"""Readers for the vendor's price histories, one-day exports and fund lists.

All cells are read as strings and then parsed strictly, so that a footer or malformed line is flagged with
a rejection reason instead of failing the job or silently producing nulls.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.text import decimal_number, is_unparseable, iso_date
from fundmill.operators.screening import flag_invalid_rows
from fundmill.schemas import HISTORY_NUMBERS
from fundmill.sources import tsv
from fundmill.sources.csv_lines import (
    SINGLE_BYTES,
    cell_text,
    read_chunks,
    split_cells,
    with_header,
)
from fundmill.sources.files import list_data_files

EXPORT_ENCODING = "GBK"

# Column name to vendor header mappings for each export.
HISTORY_HEADERS = {
    "code": "代码",
    "name": "简称",
    "dt": "日期",
    "preclose": "前收盘价(元)",
    "open": "开盘价(元)",
    "high": "最高价(元)",
    "low": "最低价(元)",
    "close": "收盘价(元)",
    "volume": "成交量(份)",
    "amount": "成交金额(元)",
    "turnover": "换手率(%)",
    "netvalue": "单位净值(元)",
}
SUPPLEMENT_HEADERS = {
    name: HISTORY_HEADERS[name]
    for name in ("code", "dt", "close", "turnover", "netvalue")
}
DAY_HEADERS = {
    name: HISTORY_HEADERS[name]
    for name in ("code", "name", "close", "turnover", "netvalue")
}
FUND_HEADERS = {
    "code": "证券代码",
    "name": "基金简称",
    "tracking": "跟踪指数代码",
    "type": "投资类型(二级分类)",
    "mer": "管理费率[单位] %",
    "cer": "托管费率[单位] %",
    "listdate": "上市日期",
    "maturitydate": "基金到期日",
}
ROW_ID_HEADER = "序号"

# Embedded quotes are escaped by doubling, and backslashes are literal.
CSV_OPTIONS = {"header": True, "escape": '"'}

Parser = Callable[[str], Column]


def parse_cells(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Parse the given string columns. For rows without a `reason`, set it from the first unparseable cell, if any.

    The raw `line` is kept only for invalid rows, so that they can be repaired. For GBK files, it has one
    character per byte.
    """
    parsed_df = df.select(
        "*", *(parse(name).alias(f"parsed_{name}") for name, parse in parsers.items())
    )
    flagged_df = flag_invalid_rows(
        parsed_df,
        {
            f"unreadable_{name}": is_unparseable(name, f"parsed_{name}")
            for name in parsers
        },
    )
    columns = dict.fromkeys([*df.columns, "reason"])
    typed_df = flagged_df.selectExpr(
        *(f"parsed_{name} AS {name}" if name in parsers else name for name in columns)
    )
    return typed_df.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))


def as_single_bytes(text: str) -> str:
    return text.encode(EXPORT_ENCODING).decode(SINGLE_BYTES)


def read_history_export(spark: SparkSession, path: str) -> DataFrame:
    """Read 13-column price histories by column position, regardless of encoding. `name` is dropped.

    The first line of each file is always skipped, as are empty lines. Each remaining line produces one row.
    """
    chunks = with_header(read_chunks(spark, list_data_files(spark, path)))
    # With plain `explode`, Spark would split each chunk a second time just to check that it is non-empty.
    lines = chunks.select("file", F.explode_outer("lines").alias("line")).dropna()
    cells = lines.withColumn("cells", F.transform(split_cells("line"), cell_text))
    columns = (
        F.get("cells", index).alias(name)
        for index, name in enumerate(HISTORY_HEADERS)
        if name != "name"
    )
    parsers = {"dt": iso_date, **dict.fromkeys(HISTORY_NUMBERS, decimal_number)}
    return parse_cells(cells.select(*columns, "file", "line"), parsers)


def read_day_export(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the undated one-day export by position, one row per record. `turnover` may have commas, so stays a string."""
    cells = tsv.read_by_position(spark, path, list(DAY_HEADERS), split_bytes)
    return parse_cells(cells, dict.fromkeys(("close", "netvalue"), decimal_number))


def read_fund_export(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read fund lists using each file's own header, one row per record. `file` and `line_order` give the source order.

    `row_id` is the record's serial number, or null if the file has no such column.
    """
    cells = tsv.read_by_header(
        spark, path, {"row_id": ROW_ID_HEADER, **FUND_HEADERS}, ["row_id"], split_bytes
    )
    parsers = {
        "mer": decimal_number,
        "cer": decimal_number,
        "listdate": iso_date,
        "maturitydate": iso_date,
    }
    return parse_cells(
        cells.withColumn("row_id", F.col("row_id").try_cast("bigint")), parsers
    )
