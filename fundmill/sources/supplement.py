"""Read the vendor's GBK-encoded close, turnover and NAV files, whose column order varies by file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.columns import ColumnOrName
from fundmill.functions.text import decimal_number, iso_date
from fundmill.sources.csv_lines import cell_text, read_chunks, split_cells, with_header
from fundmill.sources.exports import SUPPLEMENT_HEADERS, as_single_bytes, parse_cells
from fundmill.sources.files import DataFile, list_data_files


def _column_positions(header: ColumnOrName) -> Column:
    """Return the 1-based positions of the supplement columns in a header line, or null if any is missing."""
    names = F.transform(split_cells(header), cell_text)
    required_names = map(as_single_bytes, SUPPLEMENT_HEADERS.values())
    positions = F.array(
        *(F.array_position(names, name) for name in required_names)
    ).cast("array<int>")
    return F.when(F.array_min(positions) > 0, positions)


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode `content` into one row per non-empty `line` after the header, with a 0-based `line_number`.

    Content with no data lines produces one row, with both set to null. `status` is `ok` if the header has all five
    supplement columns, whose positions are stored in `layout`, and otherwise `empty` or `missing_column`.
    """
    status = "CASE WHEN layout IS NOT NULL THEN 'ok' WHEN bytes = 0 THEN 'empty' ELSE 'missing_column' END"
    return (
        with_header(files_df.withColumn("bytes", F.length("content")))
        .withColumn("layout", _column_positions("header"))
        .withColumn("status", F.expr(status))
        .select("*", F.posexplode_outer("lines").alias("line_number", "line"))
        .drop("bytes", "header", "lines")
    )


def parse_supplement(lines_df: DataFrame) -> DataFrame:
    """Extract and parse the supplement columns from the output of `split_lines`. All are null if `layout` is null."""
    columns = {
        name: cell_text(F.try_element_at("cells", F.get("layout", index)))
        for index, name in enumerate(SUPPLEMENT_HEADERS)
    }
    cells_df = (
        lines_df.withColumn("cells", split_cells("line"))
        .withColumns(columns)
        .drop("layout", "cells")
    )
    return parse_cells(
        cells_df,
        {
            "dt": iso_date,
            **dict.fromkeys(("close", "turnover", "netvalue"), decimal_number),
        },
    )


def read_supplement_files(
    spark: SparkSession, files: Sequence[DataFile], split_bytes: int | None = None
) -> DataFrame:
    """Read close, turnover and NAV from GBK files, resolving the column order from each file's header.

    `line_order` increases monotonically within each `file`. A file that is empty or missing a column produces
    a single error row with a `reason` instead of data rows.
    """
    lines_df = split_lines(read_chunks(spark, files, split_bytes))
    filtered_df = lines_df.where(
        "IF(status = 'ok', line IS NOT NULL, piece = 0 AND coalesce(line_number, 0) = 0)"
    )
    metadata = {
        "reason": F.expr("IF(status = 'ok', reason, status)"),
        "line_order": F.expr("(piece << 32) + line_number"),
    }
    return (
        parse_supplement(filtered_df)
        .withColumns(metadata)
        .drop("status", "piece", "line_number")
    )


def read_supplement_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file or all files in a folder with `read_supplement_files`."""
    return read_supplement_files(spark, list_data_files(spark, path))
