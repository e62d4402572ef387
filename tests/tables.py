"""Build landed tables and source files from test rows."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fundmill import schemas

TABLE_NAMES = (
    "vendor_bars primary_bars export_files arrow_files day_export fund_export fund_feed sector_members "
    "snapshot_responses series_responses index_quotes trading_days"
).split()

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<date>": pa.list_(pa.date32()),
}

ARCHIVE_SCHEMA = pa.schema(
    {
        "code": pa.uint32(),
        "dt": pa.date32(),
        **dict.fromkeys(schemas.PRICES, pa.uint32()),
        "volume": pa.uint64(),
        "amount": pa.uint64(),
        "trades_count": pa.uint32(),
        "adjfactor": pa.float64(),
    }
)

BASE_LANDED_AT = datetime(2025, 3, 1, tzinfo=UTC)


def create_landed_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table. IDs and `landed_at` default to row order; omitted fields with no default are null."""
    columns = (
        column.split() for column in getattr(schemas, table_name.upper()).split(", ")
    )
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns}
    )
    rows_with_defaults = (
        dict.fromkeys(("row_id", "file_id", "response_id"), row_number)
        | {
            "landed_at": BASE_LANDED_AT + timedelta(seconds=row_number),
            "file_name": "export.csv",
            "error_code": 0,
        }
        | row
        for row_number, row in enumerate(rows, start=1)
    )
    return pa.Table.from_pylist(list(rows_with_defaults), schema)


def create_landed_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_landed_table(table_name, rows), getattr(schemas, table_name.upper())
    )


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all landed tables as Parquet. Tables omitted from `rows` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_NAMES:
        pq.write_table(
            create_landed_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def to_arrow_bytes(
    table: pa.Table, compression: str | None = None, batch_rows: int | None = None
) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write_table(table, batch_rows)
    return sink.getvalue().to_pybytes()
