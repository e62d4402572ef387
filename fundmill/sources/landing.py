"""Recreate the feeds' source files from landed tables, so that file-based jobs can be replayed from the archive."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.columns import map_columns
from fundmill.functions.numbers import nan_to_null
from fundmill.schemas import HISTORY_NUMBERS
from fundmill.sources.exports import (
    CSV_OPTIONS,
    DAY_HEADERS,
    EXPORT_ENCODING,
    FUND_HEADERS,
    HISTORY_HEADERS,
)
from fundmill.sources.files import Folder, whole_file
from fundmill.sources.text_outputs import PRESERVE_WHITESPACE_OPTIONS
from fundmill.tasks import Batches, for_each_partition, ensure_min_partitions


def land_files(files: DataFrame, path: str, extension: str) -> str:
    """Write each `content` to `path/FILE_ID.extension`. Original file names are not used, as they may not be unique."""
    target = Folder(files.sparkSession, path)
    target.create()
    folder = target.uri

    def write_partition(batches: Batches) -> None:
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                with whole_file(f"{folder}/{file_id}.{extension}") as stream:
                    stream.write(content.as_buffer())

    for_each_partition(files.select("file_id", "content"), write_partition)
    return folder


def _format_number_cell(name: str) -> Column:
    """Format a double as a decimal string that round-trips exactly. NaN is left blank."""
    return F.replace(
        nan_to_null(name).cast("string"), F.lit("Infinity"), F.lit("1E999")
    )


def _rename_to_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    return df.select(*headers).toDF(*headers.values())


@contextmanager
def _allow_all_charsets(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable all Java charsets. By default, Spark writes only a few Unicode and Latin encodings."""
    conf_key = "spark.sql.legacy.javaCharsets"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def land_history_export(vendor_bars: DataFrame, path: str) -> str:
    """Write GBK CSV files with one line per bar and 13 columns, the last one empty."""
    single_line_cols = map_columns(
        lambda name: F.regexp_replace(name, r"[\r\n]", " "), ("code", "name")
    )
    formatted_df = ensure_min_partitions(vendor_bars).withColumns(
        {**single_line_cols, **map_columns(_format_number_cell, HISTORY_NUMBERS)}
    )
    export_df = _rename_to_headers(formatted_df, HISTORY_HEADERS).withColumn(
        "", F.lit(None).cast("string")
    )
    with _allow_all_charsets(vendor_bars.sparkSession):
        export_df.write.options(**CSV_OPTIONS, **PRESERVE_WHITESPACE_OPTIONS).csv(
            path, encoding=EXPORT_ENCODING, emptyValue=""
        )
    return path


def _land_tab_separated(df: DataFrame, headers: Mapping[str, str], path: str) -> str:
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    export_df = _rename_to_headers(
        df.withColumns(map_columns(_format_number_cell, double_cols)), headers
    )
    export_df.write.options(**CSV_OPTIONS, **PRESERVE_WHITESPACE_OPTIONS).csv(
        path, sep="\t"
    )
    return path


def land_day_export(day_export: DataFrame, path: str) -> str:
    """Write the one-day export as tab-separated text with a header."""
    return _land_tab_separated(day_export, DAY_HEADERS, path)


def land_fund_export(fund_export: DataFrame, path: str) -> str:
    """Write the fund list in delivery order, which is the tiebreaker for the fund master."""
    return _land_tab_separated(fund_export.orderBy("row_id"), FUND_HEADERS, path)
