"""Directory layout for job outputs."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from fundmill.operators.screening import union_rejected
from fundmill.sources.stored import DatePartitionedTable, StoredTable
from fundmill.workspace import scratch_folder, run_concurrently

Result = TypeVar("Result")


class Outputs:
    """Stores results by name, rejected input under `quarantine/` and reports under `reports/`.

    If `root` is omitted, a new scratch folder in the session's shared folder is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str | None = None) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema)

    def monthly_table(
        self, name: str, schema: str | None = None
    ) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.path(name), "month", schema)

    def daily_table(
        self, name: str, schema: str | None = None, order: Sequence[str] = ("code",)
    ) -> DatePartitionedTable:
        """Return a table partitioned by year and date, with each partition sorted by `order`."""
        return DatePartitionedTable(self.spark, self.path(name), "day", schema, order)

    def report(self, name: str) -> StoredTable:
        return self.table(f"reports/{name}")

    def quarantine(self, name: str) -> StoredTable:
        return self.table(f"quarantine/{name}")

    def set_aside(self, name: str, *rejected: DataFrame) -> None:
        """Union the rejected DataFrames, whose schemas may differ, and overwrite the quarantine table `name`."""
        self.quarantine(name).replace(union_rejected(*rejected))

    def store_and_set_aside(
        self, store_fn: Callable[[], Result], name: str, *rejected: DataFrame
    ) -> Result:
        """Run `store_fn` and quarantine the rejected rows concurrently, and return the result of `store_fn`."""
        return run_concurrently(
            self.spark, store_fn, lambda: self.set_aside(name, *rejected)
        )[0]
