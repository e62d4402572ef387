"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fundmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/fundmill-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and truncate its lineage, preserving its partitions and their row order."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(
    frame: DataFrame, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Write `frame` to Parquet and read it back, which also truncates its lineage.

    This enables column pruning and gives Spark accurate size statistics. That matters for the output of a Python
    function, whose size Spark would otherwise estimate from the input when planning broadcast joins.
    """
    staging_dir = scratch_folder(frame.sparkSession)
    frame.write.options(**(options or {})).parquet(staging_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_dir)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
