"""Jobs that update stored bars with late-arriving and corrected rows."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.jobs.outputs import Outputs
from fundmill.operators.latest import latest_per_key
from fundmill.plans import bars
from fundmill.schemas import ARCHIVED_BAR, BAR_KEY, PRIMARY_BAR, PRIMARY_COLUMNS
from fundmill.sources.arrow_ipc import scan_arrow
from fundmill.sources.stored import DatePartitionedTable, distinct_days
from fundmill.workspace import run_concurrently, stage


def primary_store(outputs: Outputs) -> DatePartitionedTable:
    return outputs.daily_table("primary_bars", f"row_id bigint, {PRIMARY_BAR}")


def refresh_primary_store(primary_bars: DataFrame, outputs: Outputs) -> DataFrame:
    """Upsert incoming bars into the store, rewriting only the affected date partitions.

    Returns the merged bars of those partitions, each with its previous row ID, if any, as `old_row_id`.
    """
    store = primary_store(outputs)
    incoming = primary_bars.where(bars.HAS_KEY).select("row_id", *PRIMARY_COLUMNS)
    days = distinct_days(incoming)
    existing = store.read_periods(days).withColumn("stored_row_id", F.col("row_id"))
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    merged = latest_per_key(
        combined, BAR_KEY, ["row_id"], F.expr("max(stored_row_id) AS old_row_id")
    )
    merged = stage(merged.drop("stored_row_id"))
    store.replace_periods(merged.select(incoming.columns), days)
    return merged


def build_refresh_report(refreshed: DataFrame, outputs: Outputs) -> DataFrame:
    """Summarize the changes to each stored date, given the result of `refresh_primary_store`."""
    store_stats = primary_store(outputs).read().groupBy("dt")
    store_stats = store_stats.agg(
        F.expr("count(*) AS bars_after"), F.expr("max(row_id) AS last_row_id")
    )
    refresh_stats = refreshed.groupBy("dt").agg(
        F.expr("count(old_row_id) AS bars_before"),
        F.expr("count_if(old_row_id != row_id) AS replaced"),
    )
    return store_stats.join(refresh_stats, "dt", "left").selectExpr(
        "dt",
        "coalesce(bars_before, bars_after) AS bars_before",
        "bars_after",
        "coalesce(replaced, 0) AS replaced",
        "replaced IS NOT NULL AS rewritten",
        "last_row_id",
    )


def upsert_vendor_bars(vendor_bars: DataFrame, outputs: Outputs) -> DataFrame:
    """Upsert a load of export lines, keeping one current row per fund and day.

    Each load's row IDs are committed with the table, so repeated or overlapping loads never double-count
    a delivery. IDs increase over time, so there is usually no overlapping load to deduplicate against.
    """
    table = outputs.monthly_table("vendor_bars")
    loads = table.notes().get("loads", [])
    min_id, max_id = (
        bound or 0
        for bound in vendor_bars.agg(F.min("row_id"), F.max("row_id")).first()
    )
    if overlapping := [
        outputs.path(load["ids"])
        for load in loads
        if load["first"] <= max_id and min_id <= load["last"]
    ]:
        applied_ids = outputs.spark.read.schema("row_id bigint").parquet(*overlapping)
        vendor_bars = vendor_bars.join(
            applied_ids.where(F.col("row_id").between(min_id, max_id)),
            "row_id",
            "left_anti",
        )
        if vendor_bars.isEmpty():
            return table.read()

    load = {
        "ids": f"progress/vendor_bars-{uuid.uuid4().hex}",
        "first": min_id,
        "last": max_id,
    }
    run_concurrently(
        outputs.spark,
        lambda: vendor_bars.select("row_id").write.parquet(outputs.path(load["ids"])),
        lambda: outputs.set_aside(
            f"vendor_bars-load-{len(loads) + 1}", bars.unkeyed_vendor_rows(vendor_bars)
        ),
    )
    table.merge(
        bars.to_vendor_deliveries(vendor_bars),
        bars.fold_deliveries,
        notes={"loads": [*loads, load]},
    )
    return table.read()


def consolidate_history(
    archive: str, primary_bars: DataFrame, outputs: Outputs
) -> DataFrame:
    """Compact the archive's small files and the landed bars into one history partitioned by year."""
    records, corrupt_files = scan_arrow(outputs.spark, archive, ARCHIVED_BAR)
    candidates, rejected = bars.history_candidates(records, primary_bars)

    def validate_row_count(written: DataFrame) -> None:
        row_count, key_count = run_concurrently(
            outputs.spark, written.count, candidates.select(*BAR_KEY).distinct().count
        )
        if row_count != key_count:
            raise RuntimeError(
                f"The history has {row_count} rows for {key_count} fund days and was not published"
            )

    def write() -> DataFrame:
        history = bars.consolidated_history(candidates)
        return outputs.table("bar_history").replace_by_year(
            history, BAR_KEY, validate_row_count
        )

    return outputs.store_and_set_aside(write, "bar_history", rejected, corrupt_files)
