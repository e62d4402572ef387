"""Skew-tolerant sort, row number and lag operators that avoid sending a whole group to one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.columns import integer_array
from fundmill.workspace import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
IDS_PER_PARTITION = 2**33

MIN_SORTED_ROWS = 25_000
MAX_SORTED_ROWS = 2_000_000


def salted_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort like `orderBy`, but allow the rows of a hot key to span multiple partitions.

    The salt is the source partition ID, which is stable across task retries.
    """
    return (
        rows.withColumn("_source", F.spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )


def sort_into_equal_partitions(
    source_df: DataFrame, order: Sequence[str], count: int
) -> DataFrame:
    """Sort `count` rows into partitions with equal row counts, even if one file holds all duplicates of a key.

    Adaptive query execution sizes partitions by compressed bytes, and duplicates compress to almost nothing.
    `source_df` must be read directly from storage so that row IDs are deterministic across task retries.
    """
    parallelism = source_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(count / MAX_SORTED_ROWS),
        min(count // MIN_SORTED_ROWS, parallelism),
        1,
    )
    partitioned_df = source_df.withColumn(
        "_number", F.monotonically_increasing_id()
    ).repartitionByRange(num_partitions, *order, "_number")
    return partitioned_df.sortWithinPartitions(*order).drop("_number")


def with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort `rows` and prepend a 1-based `position` column. Ties in `order` are broken arbitrarily.

    Rows are numbered within each sorted partition. Only the partition counts are collected to compute the offsets.
    """
    sorted_df = checkpoint(
        salted_sort(rows, order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"CAST(_id DIV {IDS_PER_PARTITION} AS INT)")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    position = (
        F.get(integer_array(offsets), partition_id) + F.col("_id") % IDS_PER_PARTITION
    )
    return sorted_df.select(position.alias("position"), *rows.columns)


def with_previous(
    rows: DataFrame, key: Sequence[str], order: str, values: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the `values` of the preceding row for the same key, or null for the first row.

    Range partitioning splits a hot key into contiguous, evenly sized partitions. A key's first row in each
    partition gets its predecessor from an aggregate with one row per key and partition.
    """
    partitioned_df = rows.repartitionByRange(*key, order)
    checkpointed_df = checkpoint(
        partitioned_df.withColumns(
            {"_piece": F.spark_partition_id(), "_values": F.struct(*values)}
        )
    )
    boundary_df = (
        checkpointed_df.groupBy(*key, "_piece")
        .agg(F.max_by("_values", order).alias("_carried"))
        .withColumn(
            "_carried",
            F.lag("_carried").over(Window.partitionBy(*key).orderBy("_piece")),
        )
    )
    local_lag = F.lag("_values").over(Window.partitionBy(*key, "_piece").orderBy(order))
    joined_df = checkpointed_df.join(boundary_df, [*key, "_piece"])
    return joined_df.select(
        *rows.columns, F.coalesce(local_lag, "_carried").alias("previous")
    )
