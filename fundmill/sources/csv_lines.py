"""Split the vendor's CSV files into lines and cells, preserving each file's own header line.

Spark's CSV source applies one header to all files, uses the first non-blank line as that header, drops whitespace-only
lines and treats a lone carriage return as a line ending. Here, tasks read byte ranges and Spark splits them instead.
"""

import io
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.columns import ColumnOrName, as_column
from fundmill.sources.files import DataFile, arrow_location
from fundmill.sources.splits import count_parts, file_splits
from fundmill.tasks import Batches, iter_rows

# No byte of a two-byte GBK character is a comma, quote, line break or digit. Lines can therefore be split using a
# single-byte encoding, which needs no GBK decoder and cannot fail on malformed text.
SINGLE_BYTES = "ISO-8859-1"

# Matches a comma followed by one cell: any quoted segments (the last may be unterminated), then any unquoted text.
CSV_CELL = r',((?:"[^"]*+(?:"|\z))*+[^,]*+)'

# Approximate maximum size of each text chunk passed to Spark for parsing.
PIECE_BYTES = 2**21


def split_cells(line: ColumnOrName) -> Column:
    """Split a CSV line into cells, preserving quotes. Most lines have no quotes and take the fast path."""
    line = as_column(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_CELL))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def cell_text(cell: Column) -> Column:
    unquoted = F.regexp_replace(F.substr(cell, F.lit(2)), '"("?)', "$1")
    return F.nullif(F.when(cell.startswith('"'), unquoted).otherwise(cell), F.lit(""))


def with_header(chunks: DataFrame) -> DataFrame:
    """Replace `content` with `header` (its first line) and `lines` (an array of the remaining non-empty lines)."""
    lines_df = chunks.withColumn(
        "lines", F.split(F.decode("content", SINGLE_BYTES), r"\r?\n|\r\z")
    ).drop("content")
    body = F.array_remove(F.slice("lines", 2, F.array_size("lines")), "")
    return lines_df.withColumns({"header": F.get("lines", 0), "lines": body})


def _iter_chunks(
    file: BinaryIO, size: int, part: int = 0, parts: int = 1
) -> Iterator[tuple[int, bytes]]:
    """Yield a file split as numbered chunks, each holding the header and the lines that start in its byte range."""
    header = file.readline()
    num_chunks = count_parts(size / parts, PIECE_BYTES)
    for chunk_index in range(part * num_chunks, (part + 1) * num_chunks):
        start, end = (
            size * bound // (parts * num_chunks)
            for bound in (chunk_index, chunk_index + 1)
        )
        file.seek(start)
        file.readline()
        yield chunk_index, (
            header + file.read(end - file.tell()) + file.readline()
            if file.tell() <= end
            else header
        )


def _read_splits(splits: Batches) -> Batches:
    for split in iter_rows(splits):
        fs, fs_path = arrow_location(split["uri"])
        with io.BufferedReader(fs.open_input_file(fs_path)) as file:
            for chunk_index, content in _iter_chunks(
                file, split["size"], split["part"], split["parts"]
            ):
                yield pa.record_batch(
                    {
                        "file": [split["file"]],
                        "piece": [chunk_index],
                        "content": [content],
                    }
                )


def _chunk_contents(files: Batches) -> Batches:
    for file in iter_rows(files):
        for chunk_index, content in _iter_chunks(
            io.BytesIO(file["content"]), len(file["content"])
        ):
            yield pa.record_batch(
                {
                    "file_id": [file["file_id"]],
                    "piece": [chunk_index],
                    "content": [content],
                }
            )


def read_chunks(
    spark: SparkSession, files: Sequence[DataFile], split_bytes: int | None = None
) -> DataFrame:
    """Read one (`file`, `piece`, `content`) row per chunk. Large files are read in parallel without shuffling lines."""
    return file_splits(spark, files, split_bytes).mapInArrow(
        _read_splits, "file string, piece long, content binary"
    )


def split_contents(files: DataFrame) -> DataFrame:
    """Split each `file_id`'s `content` into chunks that repeat its header, and repartition them across the cluster."""
    num_partitions = max(
        files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    )
    chunks = files.select("file_id", "content").mapInArrow(
        _chunk_contents, "file_id long, piece long, content binary"
    )
    return chunks.repartition(num_partitions, "file_id", "piece").drop("piece")
