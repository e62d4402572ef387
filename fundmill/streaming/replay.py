"""Replay landed tables through a streaming job in their original arrival order to rebuild its results."""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.sources.files import Folder
from fundmill.sources.landing import land_files
from fundmill.streaming.stream import Stream
from fundmill.workspace import run_concurrently

DELIVERIES = 3

# Spark ignores folders whose name starts with an underscore.
STAGING_DIR = "_waiting"


def _delivery_number(tables: Collection[DataFrame], num_deliveries: int) -> Column:
    """Bucket `landed_at` into `num_deliveries` equal-width intervals spanning all the tables."""
    landed_seconds = F.unix_seconds("landed_at")
    timestamps_df = reduce(
        DataFrame.union, (table.select("landed_at") for table in tables)
    )
    min_landed, max_landed = (
        bound or 0
        for bound in timestamps_df.agg(
            F.min(landed_seconds), F.max(landed_seconds)
        ).first()
    )
    return F.floor(
        (landed_seconds - min_landed) * num_deliveries / (max_landed - min_landed + 1)
    )


def _replay_deliveries(
    spark: SparkSession, stream: Stream, inboxes: Collection[str], num_deliveries: int
) -> DataFrame:
    """Move staged deliveries into the inboxes one at a time, restarting the stream from its checkpoint for each."""
    folders = [Folder(spark, inbox) for inbox in inboxes]
    for delivery_id in range(num_deliveries):
        for folder in folders:
            if folder.has(f"{STAGING_DIR}/delivery={delivery_id}"):
                folder.move(
                    f"{STAGING_DIR}/delivery={delivery_id}", f"delivery-{delivery_id}"
                )
        stream.catch_up()
    return stream.result()


def replay_rows(
    stream: Stream, tables: Mapping[str, DataFrame], num_deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay `tables`, keyed by inbox path, in `landed_at` order and return the job's result."""
    spark = next(iter(tables.values())).sparkSession
    delivery_col = _delivery_number(tables.values(), num_deliveries)

    def stage_table(inbox: str) -> None:
        tables[inbox].withColumn("delivery", delivery_col).write.parquet(
            f"{inbox}/{STAGING_DIR}", partitionBy="delivery"
        )

    run_concurrently(spark, *(partial(stage_table, inbox) for inbox in tables))
    return _replay_deliveries(spark, stream, tables.keys(), num_deliveries)


def replay_files(
    stream: Stream,
    inbox: str,
    files_df: DataFrame,
    extension: str,
    num_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay the rows of `files_df` as files in `inbox`, in `landed_at` order, and return the job's result."""
    delivery_col = _delivery_number([files_df], num_deliveries)

    def stage_delivery(delivery_id: int) -> None:
        land_files(
            files_df.where(delivery_col == delivery_id),
            f"{inbox}/{STAGING_DIR}/delivery={delivery_id}",
            extension,
        )

    run_concurrently(
        files_df.sparkSession,
        *(
            partial(stage_delivery, delivery_id)
            for delivery_id in range(num_deliveries)
        ),
    )
    return _replay_deliveries(files_df.sparkSession, stream, [inbox], num_deliveries)
