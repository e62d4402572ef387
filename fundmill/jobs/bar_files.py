"""Jobs that convert delivered files to bars and join the two feeds."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fundmill.functions.text import fund_number
from fundmill.jobs.outputs import Outputs
from fundmill.operators.joins import sample_join_keys, get_sample_fraction
from fundmill.operators.screening import validate_rows, split_flagged
from fundmill.plans import bars, reconcile
from fundmill.schemas import ARCHIVED_BAR, BAR_KEY, HISTORY_BAR, PRIMARY_BAR
from fundmill.sources.arrow_ipc import (
    latest_date,
    read_arrow,
    scan_arrow,
    write_arrow,
    write_history,
)
from fundmill.sources.exports import read_day_export, read_history_export
from fundmill.sources.ranges import Between
from fundmill.sources.supplement import read_supplement_export
from fundmill.workspace import run_concurrently, stage


def load_history_lines(export: str, outputs: Outputs) -> DataFrame:
    """Store the typed, unscaled lines of 13-column history exports, each with its source `file`."""
    lines = outputs.table("history_lines").replace(
        read_history_export(outputs.spark, export)
    )
    valid, rejected = split_flagged(lines)
    outputs.set_aside("history_lines", rejected)
    return valid.drop("line")


def load_supplement_lines(export: str, outputs: Outputs) -> DataFrame:
    """Load typed, unscaled lines from GBK supplement files, quarantining those without a valid fund code or date."""
    reject_rules = {
        "bad_code": F.isnull(fund_number("code")),
        "no_date": F.isnull("dt"),
    }
    valid, rejected = validate_rows(
        read_supplement_export(outputs.spark, export), reject_rules, staged=True
    )
    outputs.set_aside("supplement_lines", rejected)
    return valid.drop("line")


def write_history_bars(export: str, outputs: Outputs) -> str:
    """Convert 13-column history exports to fixed-point bars and write Arrow output named by the latest date."""
    observation = Observation()
    history, rejected = bars.history_bars(
        read_history_export(outputs.spark, export), staged=True, tally=observation
    )
    write = partial(
        write_arrow,
        history,
        outputs.root,
        "history_bars-until-{last_dt}",
        BAR_KEY,
        tally=observation,
    )
    return outputs.store_and_set_aside(write, "history_bars", rejected)


def build_history_bars(export: str, outputs: Outputs) -> DataFrame:
    """Run `write_history_bars` and read back the published bars."""
    return read_arrow(outputs.spark, write_history_bars(export, outputs))


def load_archive(archive: str, outputs: Outputs) -> DataFrame:
    """Load the primary feed's archive, quarantining corrupt files and out-of-range records."""
    records, corrupt_files = scan_arrow(outputs.spark, archive, ARCHIVED_BAR)
    signed_bars, out_of_range = bars.to_signed_archive_bars(records)
    outputs.set_aside("archive", out_of_range, corrupt_files)
    return signed_bars


def reconcile_history(export: str, primary: str, outputs: Outputs) -> DataFrame:
    """Add turnover and NAV from a folder of GBK exports to the primary bars in Arrow files.

    A corrupt primary file fails the job, since skipping it would silently produce incomplete output.
    """
    (supplement, rejected), primary_bars = run_concurrently(
        outputs.spark,
        lambda: reconcile.supplement_rows(
            read_supplement_export(outputs.spark, export), staged=True
        ),
        lambda: stage(read_arrow(outputs.spark, primary, PRIMARY_BAR)),
    )
    reconciled = reconcile.reconciled_history(primary_bars, supplement)
    write = partial(
        write_history, reconciled, outputs.root, "reconciled_history-until-{last_dt}"
    )
    return read_arrow(
        outputs.spark,
        outputs.store_and_set_aside(write, "reconciled_history", rejected),
    )


def reconcile_day(export: str, primary: str, outputs: Outputs) -> DataFrame:
    """Add turnover and NAV from the undated one-day export to the latest day of the primary bars.

    For a history written by `write_history`, only the latest month is decoded.
    """
    day = latest_date(outputs.spark, primary)
    records, day_bars = run_concurrently(
        outputs.spark,
        lambda: stage(read_day_export(outputs.spark, export)),
        lambda: stage(
            read_arrow(outputs.spark, primary, PRIMARY_BAR, [Between("dt", day, day)])
        ),
    )
    supplement, rejected = reconcile.day_supplement_rows(records, day)
    name = f"reconciled_day-{day or 'undated'}"

    def write() -> str:
        return write_arrow(
            reconcile.join_supplement_on_close(day_bars, supplement),
            outputs.root,
            name,
            BAR_KEY,
            compression=None,
        )

    return read_arrow(outputs.spark, outputs.store_and_set_aside(write, name, rejected))


def merge_feed_histories(
    vendor_bars: DataFrame, primary_bars: DataFrame, outputs: Outputs
) -> DataFrame:
    """Convert the landed vendor history to fixed point, join it to the primary bars and write both feeds' columns.

    A single pass over the vendor rows before the join collects both the rejected rows and a sample to detect hot keys.
    """
    vendor_sample, rejected = bars.history_bars(
        stage(bars.rejected_or_sampled(vendor_bars, get_sample_fraction()))
    )
    samples = vendor_sample, sample_join_keys(primary_bars, reconcile.MATCH_KEY)
    merged = reconcile.join_feed_histories(
        bars.history_bars(vendor_bars).accepted, primary_bars, samples
    )
    write = partial(
        write_arrow, merged, outputs.root, "merged_bars-until-{last_dt}", BAR_KEY
    )
    return read_arrow(
        outputs.spark, outputs.store_and_set_aside(write, "merged_bars", rejected)
    )


def merge_arrow_histories(
    vendor: str, primary: str, day: date, outputs: Outputs
) -> DataFrame:
    """Join both feeds' Arrow histories through `day` into an output named by that date. A corrupt file fails the job.

    Full rows are decoded only once, as input to the join. Hot key detection decodes only the join key columns.
    """

    def read_feed(path: str, schema: str) -> DataFrame:
        return read_arrow(outputs.spark, path, schema, [Between("dt", high=day)])

    samples = [
        sample_join_keys(
            read_feed(feed, reconcile.MATCH_KEY_SCHEMA), reconcile.MATCH_KEY
        )
        for feed in (vendor, primary)
    ]
    merged = reconcile.join_feed_histories(
        read_feed(vendor, HISTORY_BAR), read_feed(primary, PRIMARY_BAR), samples
    )
    path = write_arrow(merged, outputs.root, f"merged_bars-{day}", BAR_KEY)
    return read_arrow(outputs.spark, path)
