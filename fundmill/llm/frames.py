"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any, Literal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.llm.ragged import chunk_by_bytes
from fundmill.workspace import stage

# Bytes of text a task processes at a time. Keeps its temporary arrays small enough for the CPU cache.
SLICE_BYTES = 2**19

SMALL_BATCH_BYTES = 2**22

MAX_BROADCAST_ROWS = 1_000_000


class CachedBroadcast:
    """A broadcast value of bounded size that each worker process deserializes once and caches across tasks.

    Unlike a plain broadcast, it works on workers that don't have this package installed.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        cache = self._box.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


@contextmanager
def with_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session config for actions run inside the `with` block."""
    previous = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes for actions in the `with` block that send wide rows to Python.

    Each batch is copied several times off-heap, where Spark can neither limit nor spill it.
    """
    return with_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(SMALL_BATCH_BYTES)
    )


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    once: bool = False,
) -> Column:
    """Apply `func` as an Arrow UDF to each full text and any `extra_cols`. No other column leaves the JVM.

    With `once`, the UDF is marked nondeterministic so the optimizer cannot reorder or duplicate it.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = chunk_by_bytes(columns[0], SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    udf = F.arrow_udf(apply_in_slices, return_type)
    return (udf.asNondeterministic() if once else udf)(sanitized_text(), *extra_cols)


def replace_texts(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` wherever `new_text` is not null, updating `n_chars` if that column exists."""
    temp_col = temp_column_name()
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col).try_cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if it has few enough rows. Otherwise, joining it shuffles."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_by_keys(
    rows: DataFrame, key: str, keys: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Semi- or anti-join `rows` on `key` against `keys`, a materialized single-column DataFrame."""
    join_key = temp_column_name()
    return rows.join(
        broadcast_if_small(keys.toDF(join_key)), F.col(key) == F.col(join_key), how
    )


def deduplicate_by_key(rows: DataFrame, key: str, priority: Column) -> DataFrame:
    """Keep the row with the highest `priority` for each `key`. Rows with a null key are all kept.

    Duplicates are detected from the keys alone, to avoid aggregating wide rows whose key is unique.
    """
    counts = rows.select(F.col(key).alias("key")).dropna().groupBy("key").count()
    duplicate_keys = stage(counts.where("count > 1").select("key"))
    if duplicate_keys.isEmpty():
        return rows
    duplicates = filter_by_keys(rows, key, duplicate_keys, "semi").select(
        F.col(key).alias("key"),
        F.struct("*").alias("row"),
        priority.alias("preference"),
    )
    deduplicated = (
        duplicates.groupBy("key")
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )
    return filter_by_keys(rows, key, duplicate_keys, "anti").union(deduplicated)


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute `rows.groupBy(key).agg(...)` for joining back to a table that may be skewed on `key`.

    Adaptive query execution splits a hot key only if both sides of the join come directly from a shuffle. Wrapping the
    key in a struct stops Spark from reusing the aggregate's partitioning, which would pin that key to one task.
    """
    grouped = rows.groupBy(F.struct(key).alias("wrapped")).agg(*aggregates)
    return grouped.select(f"wrapped.{key}", *grouped.columns[1:])
