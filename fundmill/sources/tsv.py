"""Read tab-separated files into string columns, by position or by each file's header.

Each record produces one row with its `file`, its byte offset as `line_order`, the raw `line` and an error `reason`,
which is null for valid records. Empty or missing cells are null, and quoted empty cells are empty strings. Records
with malformed quoting are split on tabs without unquoting. An invalid file produces an additional row for its header,
at `line_order` 0.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.columns import first_matching_label
from fundmill.sources.files import list_data_files
from fundmill.sources.tsv_records import QUOTED_CELL_PATTERN, read_record_chunks

NO_HEADER = "no_header"
MISSING_COLUMN = "missing_column"
BAD_QUOTE = "bad_quote"
EXTRA_CELLS = "extra_cells"

# Both patterns expect a line with a tab prepended. A quote is special only at the start of a cell.
CELL_PATTERN = rf"\t({QUOTED_CELL_PATTERN}|[^\t]*+)"
VALID_QUOTING_PATTERN = rf'^(?:\t(?:{QUOTED_CELL_PATTERN}|(?!")[^\t]*+))++\z'


def _has_valid_quoting(line: Column) -> Column:
    """Return whether the line's quoting is valid, or null if it has no quotes (the common case)."""
    return F.when(
        line.contains('"'), F.concat(F.lit("\t"), line).rlike(VALID_QUOTING_PATTERN)
    )


def _cells(line: Column, quoted: Column) -> Column:
    return F.when(
        quoted, F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(CELL_PATTERN))
    ).otherwise(F.split(line, "\t"))


def _unquote_cell(cell: Column, quoted: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(quoted & cell.startswith('"'), unquoted).when(cell != "", cell)


def _with_header_names(chunks_df: DataFrame) -> DataFrame:
    header = F.col("header")
    quoted = F.col("header_quoted")
    header_names = F.transform(
        _cells(header, quoted), lambda cell: _unquote_cell(cell, quoted)
    )
    return chunks_df.withColumn("header_quoted", _has_valid_quoting(header)).withColumn(
        "titles", header_names
    )


def _explode_records(
    chunks_df: DataFrame, positions: Mapping[str, Column], width: Column, error: Column
) -> DataFrame:
    """Explode chunks into records, evaluating 1-based `positions`, `width` and file-level `error` once per chunk."""
    layout = (
        F.array(*positions.values()).cast("array<int>").alias("places"),
        width.alias("width"),
        error.alias("fault"),
    )
    exploded = F.inline_outer(F.arrays_zip("offsets", "lines")).alias(
        "line_order", "line"
    )
    lines_df = chunks_df.select("*", *layout).select(
        "file", "places", "width", "fault", exploded
    )
    line, quoted = F.col("line"), F.col("quoted")
    cells_df = (
        lines_df.where("line_order > 0 OR fault IS NOT NULL")
        .withColumn("quoted", _has_valid_quoting(line))
        .withColumn("cells", _cells(line, quoted))
    )
    has_extra_cells = F.expr(
        "size(cells) > width AND array_max(slice(cells, width + 1, size(cells))) != ''"
    )
    reason = F.coalesce(
        "fault",
        first_matching_label({BAD_QUOTE: ~quoted, EXTRA_CELLS: has_extra_cells}),
    ).alias("reason")
    cells = (
        F.expr(f"get(cells, places[{index}] - 1)") for index in range(len(positions))
    )
    columns = (
        _unquote_cell(cell, quoted).alias(name) for cell, name in zip(cells, positions)
    )
    return cells_df.select(*columns, "file", "line_order", "line", reason)


def read_by_position(
    spark: SparkSession, path: str, names: Sequence[str], split_bytes: int | None = None
) -> DataFrame:
    """Read a file or folder, mapping each record's leading cells to `names` regardless of the header names."""
    chunks_df = _with_header_names(
        read_record_chunks(spark, list_data_files(spark, path), len(names), split_bytes)
    )
    positions = {name: F.lit(position) for position, name in enumerate(names, start=1)}
    return _explode_records(
        chunks_df,
        positions,
        F.greatest(F.size("titles"), F.lit(len(names))),
        F.lit(None).cast("string"),
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    optional: Collection[str] = (),
    split_bytes: int | None = None,
) -> DataFrame:
    """Read a file or folder, using `headers` to map output columns to header names. Column order may vary by file.

    If a file lacks a column that is not `optional`, all of its records get the reason `missing_column`.
    """
    chunks_df = _with_header_names(
        read_record_chunks(spark, list_data_files(spark, path), split_bytes=split_bytes)
    )
    positions = {
        name: F.array_position("titles", header) for name, header in headers.items()
    }
    has_missing_column = (
        F.array_min(
            F.array(*(pos for name, pos in positions.items() if name not in optional))
        )
        == 0
    )
    error = first_matching_label(
        {NO_HEADER: F.col("header") == "", MISSING_COLUMN: has_missing_column}
    )
    return _explode_records(chunks_df, positions, F.size("titles"), error)
