"""Jobs that load fund lists and publish the fund master, the code list and the active universe."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.jobs.outputs import Outputs
from fundmill.operators.ordering import with_position
from fundmill.operators.screening import split_flagged
from fundmill.plans import funds, universe
from fundmill.plans.universe import ALL_FUNDS
from fundmill.sources.exports import read_fund_export
from fundmill.sources.landed import LandedTables
from fundmill.sources.text_outputs import read_csv, write_code_list, write_csv
from fundmill.sources.tsv import MISSING_COLUMN, NO_HEADER
from fundmill.workspace import run_concurrently, stage


def load_fund_exports(export: str, outputs: Outputs) -> DataFrame:
    """Load valid records from a folder of fund lists into `exported_funds`, and return the status of every record.

    Each file is parsed using its own header. The result has every record's `file`, `line_order`, `row_id` and `status`:
    `missing_column` if its file lacks a column, `damaged` if it is malformed, and otherwise `loaded`. Data columns are
    populated only for loaded records. Other records, and the headers of incomplete files, are quarantined with a reason.
    """
    valid, rejected = split_flagged(stage(read_fund_export(outputs.spark, export)))
    table = outputs.table("exported_funds")
    loaded = outputs.store_and_set_aside(
        lambda: table.replace(valid.drop("line")), "exported_funds", rejected
    )
    status = F.when(
        F.col("reason").isin(MISSING_COLUMN, NO_HEADER), MISSING_COLUMN
    ).otherwise("damaged")
    failed = rejected.where("line_order > 0").select(
        "file", "line_order", "row_id", status.alias("status")
    )
    return failed.unionByName(
        loaded.withColumn("status", F.lit("loaded")), allowMissingColumns=True
    )


def build_master_from_export(
    export: str, day: date, outputs: Outputs, name: str = "fund_master"
) -> DataFrame:
    """Build the fund master from a tab-separated fund list and write it as CSV under `name`."""
    records = stage(read_fund_export(outputs.spark, export))
    master, rejected = funds.master_from_export(records, day, ("file", "line_order"))
    outputs.store_and_set_aside(
        lambda: write_csv(master, outputs.path(name)), name, rejected
    )
    return read_csv(outputs.spark, outputs.path(name))


def _code_list_path(outputs: Outputs, day: date, sector: str) -> str:
    return outputs.path(f"fund_codes-{sector}-{day}")


def build_master_from_feed(
    tables: LandedTables, day: date, outputs: Outputs, sector: str = ALL_FUNDS
) -> DataFrame:
    """Write a sector's fund master as CSV, and its fund codes as a JSON array of strings."""
    listed = universe.listed_members(
        tables.sector_members, tables.fund_feed, day, sector
    )
    master, rejected = funds.master_from_feed(listed)
    name = f"fund_master-{sector}-{day}"
    run_concurrently(
        outputs.spark,
        lambda: write_csv(master, outputs.path(name)),
        lambda: write_code_list(listed, _code_list_path(outputs, day, sector)),
        lambda: outputs.set_aside(name, rejected),
    )
    return read_csv(outputs.spark, outputs.path(name))


def export_code_list(
    tables: LandedTables, day: date, outputs: Outputs, sector: str = ALL_FUNDS
) -> DataFrame:
    """Write the sorted fund code strings used to request history from the primary feed."""
    listed = universe.listed_members(
        tables.sector_members, tables.fund_feed, day, sector
    )
    codes = with_position(listed.select("code").distinct(), ["code"])
    write_code_list(codes, _code_list_path(outputs, day, sector))
    return codes


def build_active_universe(
    tables: LandedTables, day: date, outputs: Outputs, sector: str = ALL_FUNDS
) -> DataFrame:
    """Store the funds that are listed and not yet matured on `day`."""
    active, rejected = universe.active_universe(
        tables.sector_members, tables.fund_feed, day, sector
    )
    name = f"active_universe-{sector}-{day}"
    return outputs.store_and_set_aside(
        lambda: outputs.table(name).replace(active), name, rejected
    )


def merge_fund_export(tables: LandedTables, outputs: Outputs) -> DataFrame:
    """Upsert the fund export into the stored fund records, and return the change report.

    On the first run, the table is initialised from the API feed.
    """
    table = outputs.table("fund_records")
    if not table.exists():
        records, feed_rejected = funds.stored_records(tables.fund_feed)
        outputs.store_and_set_aside(
            lambda: table.replace(records), "fund_feed", feed_rejected
        )
    incoming, rejected = funds.incoming_records(tables.fund_export)
    changes = outputs.report("fund_record_changes").replace(
        funds.upsert_records(table.read(), incoming)
    )
    outputs.store_and_set_aside(
        lambda: table.replace(changes.select(incoming.columns)), "fund_export", rejected
    )
    return changes
