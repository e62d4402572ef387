"""Plan input splits for tasks that read files directly, grouping small files and splitting large ones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundmill.sources.files import DataFile

MIN_TASK_BYTES = 2**20
MAX_TASK_BYTES = 128 * 2**20

# Opening a file takes about as long as reading this many bytes.
FILE_OPEN_BYTES = 2**14

SPLIT_SCHEMA = "uri string, file string, size bigint, file_number bigint, part bigint, parts bigint"


def count_parts(size: float, part_bytes: float) -> int:
    return max(math.ceil(size / part_bytes), 1)


def file_splits(
    spark: SparkSession, files: Sequence[DataFile], split_bytes: int | None = None
) -> DataFrame:
    """Return one row per file split (`part` of `parts`), assigned round-robin to enough partitions to use all cores.

    Each split has at most `split_bytes`, which defaults to the target number of bytes per task.
    """
    total_cost = sum(file.size + FILE_OPEN_BYTES for file in files)
    task_bytes = min(
        max(total_cost / spark.sparkContext.defaultParallelism, MIN_TASK_BYTES),
        MAX_TASK_BYTES,
    )
    splits = []
    for file_number, file in enumerate(files):
        num_parts = count_parts(file.size, split_bytes or task_bytes)
        splits += [(*file, file_number, part, num_parts) for part in range(num_parts)]
    num_tasks = max(min(math.ceil(total_cost / task_bytes), len(splits)), 1)
    task_splits = [
        split for task in range(num_tasks) for split in splits[task::num_tasks]
    ]
    # With a local list, Spark would estimate the data read from the splits to be as small as the list and broadcast it.
    # With `parallelize`, the size is treated as unknown until it is measured at runtime.
    return spark.createDataFrame(
        spark.sparkContext.parallelize(task_splits, num_tasks),
        SPLIT_SCHEMA,
        verifySchema=False,
    )
