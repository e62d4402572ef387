"""Parquet tables with atomic overwrites of the whole table or of individual day or month partitions."""

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from itertools import groupby
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundmill.functions.dates import month_start
from fundmill.schemas import schema_ddl
from fundmill.sources.files import Folder
from fundmill.sources.ranges import Condition, RangeStats, merge_range_stats, may_match
from fundmill.sources.versions import current_version, new_version

ROWS_PER_SORTED_FILE = 500_000

# Tiered compaction threshold: this many parts at one level are compacted into a single part at the next.
PARTS_PER_FOLD = 16

# Validates the written rows before they are published. Raising aborts the commit.
Check = Callable[[DataFrame], None]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def distinct_days(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct, non-null `dt` values. Their count is bounded by the calendar, not data volume."""
    return sorted(row.dt for row in df.select("dt").dropna().distinct().collect())


class StoredTable:
    """A versioned Parquet table. Its manifest holds the schema, the current folders and writer metadata (`notes`).

    If a `schema` is given, the table reads as empty until it is first written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema

    def _manifest(self) -> dict[str, Any]:
        version = current_version(self.root)
        return version.manifest if version else {"schema": self.schema, "parts": {}}

    def _read_parts(self, predicate: Callable[[str], bool]) -> DataFrame:
        manifest = self._manifest()
        if not manifest["schema"]:
            raise FileNotFoundError(f"No table has been published at {self.root.uri}")
        if folders := [
            f"{self.root.uri}/{folder}"
            for part, folder in manifest["parts"].items()
            if predicate(part)
        ]:
            return self.spark.read.schema(manifest["schema"]).parquet(*folders)
        return empty_frame(self.spark, StructType.fromDDL(manifest["schema"]))

    def exists(self) -> bool:
        return current_version(self.root) is not None

    def notes(self) -> dict[str, Any]:
        """Return the writer metadata published with the current version."""
        return self._manifest().get("notes") or {}

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. The DataFrame stays valid after later writes."""
        return self._read_parts(lambda part: True)

    def read_parts(self, names: Collection[str]) -> DataFrame:
        """Read the named parts without listing the folders of the others."""
        return self._read_parts(set(names).__contains__)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with `df` and return the written data."""
        with new_version(self.root) as version:
            df.write.parquet(
                version.uri, partitionBy=list(partition_by), compression="zstd"
            )
            written_df = self.spark.read.schema(df.schema).parquet(version.uri)
            if check:
                check(written_df)
            version.manifest = {
                "schema": schema_ddl(df),
                "parts": {"all": version.name},
            }
        return written_df

    def replace_by_year(
        self, df: DataFrame, order: Sequence[str], check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table, partitioned by year of `dt`. Each year is sorted by `order` within and across files."""
        sorted_df = df.withColumn("year", F.year("dt")).orderBy("year", *order)
        return self.replace(sorted_df, ["year"], check).drop("year")

    def append(self, df: DataFrame, part: str, stats: RangeStats | None = None) -> None:
        """Append `df` under the name `part`. Reusing the name of the latest part overwrites that part.

        Earlier parts are compacted as they accumulate, so the part count is logarithmic in the number of appends.
        """
        while self._fold_some(but=part):
            pass
        self._put_part(df, part, {"level": 0, "extent": stats})

    def parts_matching(self, conditions: Sequence[Condition]) -> set[str]:
        """Return the appended parts that may contain a row satisfying all `conditions`, based on min/max statistics."""
        return {
            part
            for part, metadata in self._appended().items()
            if may_match(metadata["extent"] or {}, conditions)
        }

    def _appended(self) -> dict[str, dict]:
        """Return each part's range statistics (`extent`), if known, and number of compactions (`level`)."""
        manifest = self._manifest()
        return dict.fromkeys(
            manifest["parts"], {"level": 0, "extent": None}
        ) | manifest.get("appended", {})

    def _put_part(
        self, df: DataFrame, part: str, metadata: dict, replaced: Collection[str] = ()
    ) -> None:
        manifest = self._manifest()
        parts, appended = (
            {
                name: entry
                for name, entry in manifest.get(section, {}).items()
                if name not in replaced
            }
            for section in ("parts", "appended")
        )
        with new_version(self.root) as version:
            df.write.parquet(version.uri, compression="zstd")
            parts[part], appended[part] = version.name, metadata
            version.manifest = {
                "schema": schema_ddl(df),
                "parts": parts,
                "appended": appended,
            }

    def _fold_some(self, but: str) -> bool:
        appended = self._appended()
        by_level = sorted(
            (metadata["level"], part)
            for part, metadata in appended.items()
            if part != but
        )
        for level, entries in groupby(by_level, lambda entry: entry[0]):
            if len(parts := [part for _, part in entries]) >= PARTS_PER_FOLD:
                part_stats = [appended[part]["extent"] for part in parts]
                metadata = {
                    "level": level + 1,
                    "extent": (
                        merge_range_stats(part_stats) if all(part_stats) else None
                    ),
                }
                self._put_part(
                    self.read_parts(parts),
                    f"folded-{uuid.uuid4().hex}",
                    metadata,
                    parts,
                )
                return True
        return False


class DatePartitionedTable(StoredTable):
    """A table partitioned by non-null `dt` into folders such as `year=2025/day=2025-02-21`, each sorted by `order`.

    A period is a day or month partition, identified by its start date. A write leaves all other partitions
    untouched. Unlike a dynamic partition overwrite, it replaces its partitions atomically and can empty them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Literal["day", "month"],
        schema: str | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.period = period
        self.order = order

    def _period_start(self) -> Column:
        return month_start("dt") if self.period == "month" else F.col("dt")

    def _arrange(self, df: DataFrame, num_periods: int) -> DataFrame:
        """Repartition so that a small period is written as one file and a large one is spread over many tasks."""
        df = df.withColumns({"year": F.year("dt"), self.period: self._period_start()})
        if not self.order:
            return df.hint("rebalance", self.period)
        num_tasks = max(
            min(num_periods, self.spark.sparkContext.defaultParallelism),
            df.count() // ROWS_PER_SORTED_FILE,
            1,
        )
        partitioned_df = df.repartitionByRange(num_tasks, self.period, *self.order)
        return partitioned_df.sortWithinPartitions("year", self.period, *self.order)

    def periods(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._manifest()["parts"]))

    def periods_of(self, df: DataFrame) -> list[date]:
        return distinct_days(df.select(self._period_start().alias("dt")))

    def read_periods(self, periods: Collection[date]) -> DataFrame:
        return self.read_parts([str(start) for start in periods])

    def replace_periods(
        self,
        df: DataFrame,
        periods: Collection[date],
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions in `periods` with `df`. A sorted table evaluates `df` more than once."""
        replaced = set(map(str, periods))
        parts = {
            part: folder
            for part, folder in self._manifest()["parts"].items()
            if part not in replaced
        }
        with new_version(self.root) as version:
            partitioned_df = self._arrange(df, len(periods))
            partitioned_df.write.parquet(
                version.uri, partitionBy=["year", self.period], compression="zstd"
            )
            for year_dir in {f"{version.name}/year={start.year}" for start in periods}:
                parts |= {
                    name.partition("=")[2]: f"{year_dir}/{name}"
                    for name in self.root.names(year_dir)
                }
            version.manifest = {
                "schema": schema_ddl(df),
                "parts": parts,
                "notes": notes,
            }

    def merge(
        self,
        updates_df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        periods: Collection[date] | None = None,
        notes: dict[str, Any] | None = None,
    ) -> Collection[date]:
        """Upsert `updates_df` and return the affected periods.

        `deduplicate` reduces the union of existing and new rows to one row per key. Pass `periods` if they are
        already known, to avoid an extra scan of the updates.
        """
        if periods is None:
            periods = self.periods_of(updates_df)
        if self.exists():
            updates_df = self.read_periods(periods).unionByName(updates_df)
        self.replace_periods(deduplicate(updates_df), periods, notes)
        return periods
