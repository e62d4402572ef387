"""Watch the export folder and ingest each new GBK file exactly once."""

import posixpath

from pyspark.sql import DataFrame

from fundmill.jobs.outputs import Outputs
from fundmill.plans.reconcile import supplement_rows
from fundmill.sources.files import DataFile, list_data_files
from fundmill.sources.supplement import read_supplement_files
from fundmill.streaming.stream import (
    Stream,
    checkpointed_writer,
    inbox_reader,
    stream_session,
)

# Process a large backlog in several micro-batches, which also bounds the number of paths collected per batch.
FILES_PER_BATCH = 50_000

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
SUPPLEMENT_ROW_SCHEMA = (
    "file string, code bigint, dt date, close bigint, turnover double, netvalue bigint"
)


def export_files_stream(inbox: str, outputs: Outputs) -> Stream:
    """Append the fixed-point close, turnover and NAV rows of each new file, with the source `file` name.

    The stream carries only paths, so a large file can still be split across tasks. Each micro-batch is
    appended under its batch ID, so replaying it after a restart is idempotent. Spark skips zero-byte
    files, so they are detected and quarantined once at each startup.
    """
    spark = outputs.spark
    table = outputs.table("supplement_rows", SUPPLEMENT_ROW_SCHEMA)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = [
            DataFile(uri, posixpath.basename(uri), size)
            for uri, size in batch_df.collect()
        ]
        valid_df, rejected_df = supplement_rows(
            read_supplement_files(spark, files), staged=True
        )
        name = f"supplement_rows-batch-{batch_id}"
        outputs.store_and_set_aside(
            lambda: table.append(valid_df.drop("line", "line_order"), name),
            name,
            rejected_df,
        )

    def quarantine_empty_files() -> None:
        empty = [
            (file.name, "empty")
            for file in list_data_files(spark, inbox, recursive=True)
            if file.size == 0
        ]
        outputs.quarantine("supplement_rows-empty").replace(
            spark.createDataFrame(empty, "file string, reason string")
        )

    reader = inbox_reader(stream_session(spark), inbox).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    stream_df = reader.load(inbox, "binaryFile", BINARY_FILE_SCHEMA).select(
        "path", "length"
    )
    return Stream(
        checkpointed_writer(stream_df, outputs, "export_files").foreachBatch(
            append_batch
        ),
        table.read,
        quarantine_empty_files,
    )
