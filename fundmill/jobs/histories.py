"""Jobs that build the full bar history from all data delivered by both feeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.text import fund_number
from fundmill.jobs import bar_files, bar_stores, daily_bars, funds
from fundmill.jobs.extracts import write_unsigned_history
from fundmill.jobs.outputs import Outputs
from fundmill.plans import histories
from fundmill.plans.reconcile import supplement_rows
from fundmill.sources.landed import LandedTables
from fundmill.sources.supplement import read_supplement_export
from fundmill.workspace import run_concurrently, stage


def write_primary_history(
    archive: str, tables: LandedTables, day: date, outputs: Outputs
) -> str:
    """Write primary bars through `day` as unsigned Arrow files, for the funds on that day's code list."""
    codes, history = run_concurrently(
        outputs.spark,
        lambda: funds.export_code_list(tables, day, outputs),
        lambda: bar_stores.consolidate_history(archive, tables.primary_bars, outputs),
    )
    fund_numbers = codes.select(fund_number("code").alias("code"))
    listed_bars = history.where(F.col("dt") <= day).join(
        fund_numbers, "code", "left_semi"
    )
    return write_unsigned_history(listed_bars, f"primary_history-{day}", outputs)


def build_history(
    export: str, archive: str, tables: LandedTables, day: date, outputs: Outputs
) -> DataFrame:
    """Convert both feeds' histories to Arrow files, and publish their join through `day` as `merged_bars-DAY`."""
    vendor_path, primary_path = run_concurrently(
        outputs.spark,
        lambda: bar_files.write_history_bars(export, outputs),
        lambda: write_primary_history(archive, tables, day, outputs),
    )
    return bar_files.merge_arrow_histories(vendor_path, primary_path, day, outputs)


def add_to_spliced_history(bars: DataFrame, outputs: Outputs) -> DataFrame:
    """Merge historical or daily bars into `spliced_bars`, overwriting the affected monthly partitions.

    The result does not depend on load order.
    """
    table = outputs.monthly_table("spliced_bars", histories.SPLICED_BAR_SCHEMA)
    bars = stage(bars)
    months = table.periods_of(bars)
    table.replace_periods(
        histories.splice_bars(table.read_periods(months), bars), months
    )
    return table.read()


def splice_history(export: str, tables: LandedTables, outputs: Outputs) -> DataFrame:
    """Store the primary bars confirmed by a folder of GBK exports, and extend them with the API's daily bars."""

    def store_history() -> None:
        supplement, rejected = supplement_rows(
            read_supplement_export(outputs.spark, export), staged=True
        )
        confirmed = histories.history_with_units(tables.primary_bars, supplement)
        outputs.store_and_set_aside(
            lambda: add_to_spliced_history(confirmed, outputs), "spliced_bars", rejected
        )

    _, daily = run_concurrently(
        outputs.spark,
        store_history,
        lambda: daily_bars.backfill_daily_bars(tables, outputs),
    )
    return add_to_spliced_history(histories.daily_with_turnover(daily), outputs)
