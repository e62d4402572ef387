"""Queries that join and reconcile the vendor and primary feeds."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.jobs import bar_files, research
from fundmill.jobs.outputs import Outputs
from fundmill.plans.reconcile import agreement_by_day
from fundmill.queries import sql
from fundmill.schemas import PRICES, PRIMARY_COLUMNS
from fundmill.sources.arrow_ipc import write_arrow
from fundmill.sources.landed import LandedTables
from fundmill.sources.landing import land_day_export, land_files
from fundmill.workspace import run_concurrently


def _write_primary_to_inbox(primary_bars: DataFrame, outputs: Outputs) -> str:
    return write_arrow(
        primary_bars.select(*PRIMARY_COLUMNS),
        outputs.path("inbox"),
        "primary",
        from_storage=True,
    )


def reconcile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich primary bars with turnover and NAV from the vendor's GBK-encoded files where closing prices match."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    export, primary_path = run_concurrently(
        spark,
        lambda: land_files(
            tables.supplement_files, outputs.path("inbox/vendor"), "csv"
        ),
        lambda: _write_primary_to_inbox(tables.primary_bars, outputs),
    )
    return bar_files.reconcile_history(export, primary_path, outputs)


def reconcile_day(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the latest day's primary bars with turnover and NAV from the vendor's undated single-day export."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    export, primary_path = run_concurrently(
        spark,
        lambda: land_day_export(tables.day_export, outputs.path("inbox/vendor")),
        lambda: _write_primary_to_inbox(tables.primary_bars, outputs),
    )
    return bar_files.reconcile_day(export, primary_path, outputs)


RECONCILE_DAY_SQL = f"""
    SELECT {", ".join(PRIMARY_COLUMNS)}, turnover, netvalue
    FROM primary_bars JOIN {sql.DAY_SUPPLEMENT} USING (code, dt, close)"""


def merge_feed_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join vendor and primary bars on code, date and close, keeping the columns from both feeds."""
    tables = LandedTables(spark, folder)
    return bar_files.merge_feed_histories(
        tables.vendor_bars, tables.primary_bars, Outputs(spark)
    )


MERGE_FEED_HISTORIES_SQL = f"""
    SELECT v.*, p.preclose AS preclose_right, p.open AS open_right, p.high AS high_right, p.low AS low_right,
           p.volume AS volume_right, p.amount AS amount_right, p.trades_count, p.adjfactor
    FROM {sql.HISTORY_BARS} v JOIN primary_bars p ON p.code = v.code AND p.dt = v.dt AND p.close = v.close"""


def reconcile_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each fund and date that fails reconciliation, with the reason."""
    return research.store_reconcile_breaks(LandedTables(spark, folder), Outputs(spark))


RECONCILE_BREAKS_SQL = f"""
    SELECT code, dt,
           CASE WHEN p.row_id IS NULL THEN 'vendor_only' WHEN v.row_id IS NULL THEN 'primary_only'
                WHEN {sql.known("v.close")} IS NULL OR p.close IS NULL THEN 'null_close'
                ELSE 'close_differs' END AS reason,
           {sql.known("v.close")} AS vendor_close, p.close AS primary_close
    FROM {sql.VENDOR_BARS} v FULL JOIN {sql.PRIMARY_BARS} p USING (code, dt)
    WHERE ({sql.fixed("v.close")} = p.close) IS NOT TRUE"""


def feed_agreement_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily fund coverage and per-field match counts between the vendor and primary feeds."""
    tables = LandedTables(spark, folder)
    return agreement_by_day(tables.vendor_bars, tables.primary_bars)


FEED_AGREEMENT_BY_DAY_SQL = f"""
    SELECT dt, count(v.row_id) AS vendor_funds, count(p.row_id) AS primary_funds,
           count(v.row_id) FILTER (p.row_id IS NOT NULL) AS common_funds,
           {", ".join(f"count(*) FILTER ({sql.fixed('v.' + name)} = p.{name}) AS {name}_equal" for name in PRICES)},
           count(*) FILTER (try_cast(trunc(coalesce({sql.known("v.volume")}, 0)) AS BIGINT) = p.volume
                            AND v.row_id IS NOT NULL) AS volume_equal,
           count(*) FILTER (try_cast(coalesce({sql.scaled("v.amount")}, 0) AS BIGINT) = p.amount
                            AND v.row_id IS NOT NULL) AS amount_equal
    FROM {sql.VENDOR_BARS} v FULL JOIN {sql.PRIMARY_BARS} p USING (code, dt) GROUP BY dt"""
