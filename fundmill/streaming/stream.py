"""Shared streaming utilities: the inbox file source, per-job checkpoints and trigger modes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from fundmill.jobs.outputs import Outputs
from fundmill.sources.files import Folder


@dataclass(frozen=True)
class Stream:
    """A streaming job that resumes from its checkpoint. `result` reads the output written so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    before_start: Callable[[], object] = lambda: None

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.before_start()
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def start(self, interval: str) -> StreamingQuery:
        """Start a long-running query that triggers every `interval`, such as `"1 minute"`."""
        self.before_start()
        return self.writer.trigger(processingTime=interval).start()


def stream_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with streaming defaults. The caller's settings take precedence."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        # AQE does not coalesce state store partitions, and each one writes files in every micro-batch.
        "spark.sql.shuffle.partitions": parallelism,
        # Otherwise Spark launches one task per file in a batch just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # None of these streams emit rows when only the watermark advances, so state eviction can wait for new data.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    session = spark.newSession()
    for key, value in (defaults | spark.conf.getAll).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def inbox_reader(spark: SparkSession, inbox: str) -> DataStreamReader:
    """Return a recursive file stream reader, creating `inbox` if needed. Files must be added atomically."""
    Folder(spark, inbox).create()
    # Moved or copied files often keep their modification time, and by default Spark skips files that seem a week late.
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    return inbox_reader(spark, inbox).schema(schema).parquet(inbox)


def checkpointed_writer(df: DataFrame, outputs: Outputs, name: str) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", outputs.path(f"progress/stream-{name}")
    )
