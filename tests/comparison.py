"""Compare results ignoring row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def arrow_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return arrow_rows(df.toArrow())


def _sort_key(row: tuple, float_columns: set[int]) -> tuple:
    normalized = (
        value.timestamp() if isinstance(value, datetime) else value for value in row
    )
    return (
        [repr(value) for i, value in enumerate(normalized) if i not in float_columns],
        [
            f"{row[i] + 0.0:.9g}" if row[i] is not None else ""
            for i in sorted(float_columns)
        ],
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12) or repr(
            actual
        ) == repr(expected)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    float_columns = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row, float_columns))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        # Parquet statistics exclude NaN, so this optimizer wrongly infers that a column contains none.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    actual = df.toArrow()
    expected = run_sql(statement, folder)
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))
