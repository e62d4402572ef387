"""Split tab-separated files into records by byte range, supporting line breaks in quoted cells.

A record is one line, unless that line has an unclosed quote and the following lines complete a well-formed record with
the expected number of cells. An unterminated quote therefore corrupts only its own line.

A task cannot tell whether its split starts inside a quoted cell. It backtracks to a line boundary that no multiline
record could span, regardless of where that record started, and reads forward from there. Any choice of splits thus
yields the same records as a sequential read, in one pass and without a shuffle.
"""

import codecs
import io
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundmill.sources.files import DataFile, arrow_location
from fundmill.sources.splits import file_splits
from fundmill.tasks import Batches, arrow_schema, iter_rows

# Quotes inside a quoted cell are escaped by doubling.
QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'

_QUOTED_CELL_RE = re.compile(QUOTED_CELL_PATTERN.encode())
_CELL_PATTERN = rf'(?:{QUOTED_CELL_PATTERN}|[^"\t\n]*+)'
_WELL_FORMED_RECORD_RE = re.compile(
    rf"{_CELL_PATTERN}(?:\t{_CELL_PATTERN})*+\r?(?:\n|\Z)".encode()
)

# A quote that spans a line break and stays open for this many bytes is treated as unterminated.
MAX_RECORD_BYTES = 2**21

# Approximate size of the record chunks passed to Spark for parsing.
PIECE_BYTES = 2**22

CHUNK_SCHEMA = "file string, header string, offsets array<bigint>, lines array<string>"


def _line_bounds(data: bytes) -> np.ndarray:
    return np.r_[
        0,
        np.flatnonzero(np.frombuffer(data, np.uint8)[:-1] == ord("\n")) + 1,
        len(data),
    ]


def _count_cells(record: bytes) -> int:
    return _QUOTED_CELL_RE.sub(b"", record).count(b"\t") + 1


def _decode_record(record: bytes) -> str:
    return record.removesuffix(b"\n").removesuffix(b"\r").decode(errors="replace")


def _match_well_formed_record(data: bytes, start: int, limit: int) -> bytes:
    """Return the record at `start` if its quotes enclose only whole cells and it ends by `limit`, else empty bytes."""
    match = _WELL_FORMED_RECORD_RE.match(data, start, limit + 1)
    return match.group() if match and match.end() <= limit else b""


class RecordFile:
    """A UTF-8 file whose records should have as many cells as its `header`, and at least `min_cells`."""

    def __init__(
        self,
        file: BinaryIO,
        min_cells: int = 1,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        self._file, self._reach = file, max_record_bytes
        start = (
            len(codecs.BOM_UTF8)
            if file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            else 0
        )
        file.seek(start)
        header = file.readline()
        if header.count(b'"') % 2 and (
            record := _match_well_formed_record(
                self._read(start, start), 0, self._reach
            )
        ):
            header = record
        self.header = _decode_record(header)
        self._body = start + len(header)
        self._cells = max(_count_cells(header), min_cells)

    def _read(self, start: int, end: int) -> bytes:
        """Read whole lines from `start`, with enough lookahead to cover any record that starts before `end`."""
        self._file.seek(start)
        return self._file.read(end - start + self._reach) + self._file.readline()

    def _next_line(self, offset: int) -> int:
        if offset <= self._body:
            return self._body
        self._file.seek(offset - 1)
        return offset - 1 + len(self._file.readline())

    def _full_record_end(self, data: bytes, start: int, limit: int) -> int | None:
        record = _match_well_formed_record(data, start, limit)
        return (
            start + len(record)
            if record and _count_cells(record) == self._cells
            else None
        )

    def _long_records(
        self, data: bytes, bounds: np.ndarray, scan_end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate multiline record that starts before `scan_end`."""
        quote_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(data, np.uint8) == ord('"')), bounds
            )
        )
        starts, line_ends = (
            offsets[quote_counts % 2 == 1].tolist()
            for offsets in (bounds[:-1], bounds[1:])
        )
        for index, start in enumerate(starts[: bisect_left(starts, scan_end)]):
            limit = start + self._reach
            if end := self._full_record_end(data, start, limit):
                # If the line already has all its cells, prefer a later record whose opening quote it would consume.
                has_all_cells = (
                    data.count(b"\t", start, line_ends[index]) + 1 == self._cells
                )
                overlapping_starts = (
                    starts[index + 1 : bisect_left(starts, end)]
                    if has_all_cells
                    else []
                )
                if not any(
                    self._full_record_end(data, other_start, limit)
                    for other_start in overlapping_starts
                ):
                    yield start, end

    def _certain_start(self, line_start: int) -> int:
        """Find a record boundary at or before `line_start` that is valid however the preceding data is parsed."""
        while (scan_start := self._next_line(line_start - self._reach)) < line_start:
            data = self._read(scan_start, line_start)
            spans = self._long_records(
                data, _line_bounds(data), line_start - scan_start
            )
            if (
                spanning_start := next(
                    (start for start, end in spans if scan_start + end > line_start),
                    None,
                )
            ) is None:
                break
            line_start = scan_start + spanning_start
        return line_start

    def records(
        self, start: int, end: int, chunk_bytes: int = PIECE_BYTES
    ) -> Iterator[list[tuple[int, str]]]:
        """Yield chunks of `(offset, text)` pairs for records that start in `[start, end)`, skipping empty lines."""
        position = self._certain_start(self._next_line(start))
        while position < end and (
            data := self._read(position, min(position + chunk_bytes, end))
        ):
            size = min(chunk_bytes, end - position)
            bounds = _line_bounds(data)
            is_record_boundary = np.ones(len(bounds), bool)
            previous_end = 0
            for rec_start, rec_end in self._long_records(data, bounds, size):
                if rec_start >= previous_end:
                    is_record_boundary[
                        bounds.searchsorted(rec_start)
                        + 1 : bounds.searchsorted(rec_end)
                    ] = False
                    previous_end = rec_end
            bounds = bounds[is_record_boundary]
            offsets = bounds[: bounds.searchsorted(size) + 1].tolist()
            decoded = (
                (position + rec_start, _decode_record(data[rec_start:rec_end]))
                for rec_start, rec_end in pairwise(offsets)
            )
            yield [
                (offset, record)
                for offset, record in decoded
                if record and offset >= start
            ]
            position += offsets[-1]


def read_record_chunks(
    spark: SparkSession,
    files: Sequence[DataFile],
    min_cells: int = 1,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return one row per chunk, with its `file`, `header`, and the `lines` and byte `offsets` of its records.

    The header is also emitted once as a record at offset 0, so even an empty file produces a chunk.
    """
    schema = arrow_schema(CHUNK_SCHEMA)

    def read_splits(splits: Batches) -> Batches:
        for split in iter_rows(splits):
            filesystem, path = arrow_location(split["uri"])
            start, end = (
                split["size"] * part // split["parts"]
                for part in (split["part"], split["part"] + 1)
            )
            with io.BufferedReader(filesystem.open_input_file(path)) as stream:
                file = RecordFile(stream, min_cells)
                file_columns = [split["file"]], [file.header]
                if split["part"] == 0:
                    yield pa.record_batch(
                        [*file_columns, [[0]], [[file.header]]], schema=schema
                    )
                for records in filter(None, file.records(start, end)):
                    yield pa.record_batch(
                        [*file_columns, *([column] for column in zip(*records))],
                        schema=schema,
                    )

    return file_splits(spark, files, split_bytes).mapInArrow(read_splits, CHUNK_SCHEMA)
