"""Helpers for functions that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def column_type_ddl(rows: DataFrame, column: str) -> str:
    """Return a column's type as DDL, for building an output schema with the same key type."""
    return rows.schema[column].dataType.simpleString()


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def iter_sorted_groups(batches: Batches, column: str) -> Iterator[tuple[Any, Batches]]:
    """Group input sorted by `column` into (key, batches) pairs, without loading a whole group into memory."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[column]).run_ends.to_pylist()]
        )
    )
    return groupby(slices, lambda rows: rows[column][0].as_py())


def rebatched(batches: Batches, rows: int) -> Batches:
    """Yield the input in batches of `rows` records each. The last batch may be smaller."""
    buffer, remaining = [], rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            buffer = []
            batch = batch[remaining:]
            remaining = rows
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < rows:
        yield pa.concat_batches(buffer)


def for_each_partition(rows: DataFrame, action: Callable[[Batches], None]) -> None:
    """Like `DataFrame.foreachPartition`, without pickling each row. A task may run more than once."""

    def process_partition(batches: Batches) -> Batches:
        action(batches)
        return iter(())

    rows.mapInArrow(process_partition, "nothing boolean").collect()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for small tables whose rows are expensive to process.

    A large table already has more partitions than there are cores, and is not shuffled. Use this on scans
    only: getting the partition count of a plan that contains a shuffle executes that shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
