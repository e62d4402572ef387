"""Command-line interface: `python -m fundmill COMMAND ...`, with one command per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundmill.jobs import (
    bar_files,
    bar_stores,
    daily_bars,
    day_files,
    end_of_day,
    extracts,
    funds,
    histories,
    indices,
    research,
    units,
)
from fundmill.jobs.outputs import Outputs
from fundmill.operators.correlation import NEAR_IDENTICAL
from fundmill.plans.backtest import LOOKBACK_MONTHS, PORTFOLIOS
from fundmill.plans.units import REQUEST_FIELDS
from fundmill.plans.universe import ALL_FUNDS
from fundmill.queries.catalog import discover_queries
from fundmill.session import build_session
from fundmill.sources.landed import LandedTables
from fundmill.streaming import bars as bar_streams
from fundmill.streaming.export_files import export_files_stream
from fundmill.streaming.index_returns import index_returns_stream
from fundmill.streaming.reconcile import MAX_HOURS_APART, reconcile_stream
from fundmill.streaming.request_failures import request_failures_stream
from fundmill.streaming.stream import Stream

logger = logging.getLogger(__name__)

RECONCILE_MODES = {
    "single": bar_files.reconcile_day,
    "all": bar_files.reconcile_history,
}


class Command(NamedTuple):
    """A CLI subcommand. `run` receives `options` as keyword arguments, plus `outputs` for the `--output` folder."""

    summary: str
    options: Sequence[str]
    run: Callable[..., DataFrame | Stream | str]


def _options() -> dict[str, dict]:
    def path_option(help_text: str) -> dict:
        return {"required": True, "metavar": "PATH", "help": help_text}

    return {
        "tables": path_option("folder of landed tables"),
        "export": path_option("the vendor's export: a file or a folder of files"),
        "vendor": path_option("the vendor's history as `history-bars` writes it"),
        "primary": path_option("the primary feed's Arrow file or folder"),
        "history": path_option(
            "a stored history of bars, such as `store-history` writes"
        ),
        "archive": path_option("folder of the primary feed's archived Arrow files"),
        "quotes": path_option("Arrow file or folder with index code, date and close"),
        "inbox": path_option("folder in which new files arrive"),
        "vendor_inbox": path_option("folder in which the vendor's rows arrive"),
        "primary_inbox": path_option("folder in which the primary feed's rows arrive"),
        "day": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "target date (default: today)",
        },
        "only": {
            "type": date.fromisoformat,
            "help": "one date (default: all that have landed)",
        },
        "start": {
            "type": date.fromisoformat,
            "required": True,
            "help": "first date of the history",
        },
        "end": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "last date (default: today)",
        },
        "since": {
            "type": date.fromisoformat,
            "help": "first date (default: the earliest)",
        },
        "until": {
            "type": date.fromisoformat,
            "help": "last date (default: the latest)",
        },
        "funds": {
            "nargs": "+",
            "type": int,
            "metavar": "NUMBER",
            "help": "six-digit fund numbers (default: all)",
        },
        "request": {
            "default": "extract",
            "help": "name of the extract (default: %(default)s)",
        },
        "lookback_months": {
            "type": int,
            "default": LOOKBACK_MONTHS,
            "help": "to rank by (default: %(default)s)",
        },
        "portfolios": {
            "type": int,
            "default": PORTFOLIOS,
            "help": "how many (default: %(default)s)",
        },
        "codes": {
            "nargs": "*",
            "default": [],
            "help": "text codes of the funds (default: all)",
        },
        "sector": {"default": ALL_FUNDS, "help": "sector id (default: %(default)s)"},
        "name": {
            "default": "fund_master",
            "help": "name of the output (default: %(default)s)",
        },
        "kind": {
            "choices": REQUEST_FIELDS,
            "default": "units_nav",
            "help": "kind of request (default: %(default)s)",
        },
        "mode": {
            "choices": RECONCILE_MODES,
            "default": "single",
            "help": "one day or all (default: %(default)s)",
        },
        "threshold": {
            "type": float,
            "default": NEAR_IDENTICAL,
            "help": "for both correlations (default: %(default)s)",
        },
        "max_hours_apart": {
            "type": int,
            "default": MAX_HOURS_APART,
            "help": "between landings (default: %(default)s)",
        },
        "query": {
            "required": True,
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "see the command `queries`",
        },
    }


JOBS = {
    "history-bars": Command(
        "CSV price history to fixed-point Arrow bars",
        ["export"],
        bar_files.build_history_bars,
    ),
    "reconcile": Command(
        "add the vendor's turnover and NAV to the primary bars",
        ["export", "primary", "mode"],
        lambda mode, **inputs: RECONCILE_MODES[mode](**inputs),
    ),
    "merge-feeds": Command(
        "join both feeds' Arrow histories",
        ["vendor", "primary", "day"],
        bar_files.merge_arrow_histories,
    ),
    "build-history": Command(
        "convert both feeds' histories and join them",
        ["export", "archive", "tables", "day"],
        histories.build_history,
    ),
    "splice-history": Command(
        "continue the reconciled history with daily bars",
        ["export", "tables"],
        histories.splice_history,
    ),
    "merge-landed-feeds": Command(
        "join both feeds' landed tables, keeping all fields",
        ["tables"],
        lambda tables, outputs: bar_files.merge_feed_histories(
            tables.vendor_bars, tables.primary_bars, outputs
        ),
    ),
    "store-history": Command(
        "the current primary bars as Arrow files by month",
        ["tables"],
        lambda tables, outputs: extracts.store_primary_history(
            tables.primary_bars, outputs
        ),
    ),
    "extract": Command(
        "some dates and funds of a history",
        ["history", "request", "since", "until", "funds"],
        extracts.extract_bars,
    ),
    "load-fund-exports": Command(
        "a folder of fund lists as one table", ["export"], funds.load_fund_exports
    ),
    "master-from-export": Command(
        "fund master from a fund list",
        ["export", "day", "name"],
        funds.build_master_from_export,
    ),
    "master-from-feed": Command(
        "fund master from the API's records",
        ["tables", "day", "sector"],
        funds.build_master_from_feed,
    ),
    "code-list": Command(
        "a sector's listed funds as JSON",
        ["tables", "day", "sector"],
        funds.export_code_list,
    ),
    "active-universe": Command(
        "the funds active on a date",
        ["tables", "day", "sector"],
        funds.build_active_universe,
    ),
    "daily-bars": Command(
        "one day's bars of the active funds",
        ["tables", "day"],
        daily_bars.build_daily_bars,
    ),
    "backfill-bars": Command(
        "the daily bars of all unfinished dates",
        ["tables"],
        daily_bars.backfill_daily_bars,
    ),
    "day-files": Command(
        "one unsigned Arrow file of bars per day",
        ["tables", "only"],
        day_files.publish_day_files,
    ),
    "units-history": Command(
        "history of units, with or without NAV",
        ["tables", "kind", "start", "end", "codes"],
        lambda tables, **request: units.build_history(
            tables.series_responses, **request
        ),
    ),
    "retry-lists": Command(
        "the codes to request again",
        ["tables"],
        lambda tables, outputs: units.write_retry_lists(
            tables.series_responses, outputs
        ),
    ),
    "index-closes": Command(
        "one day's closes of the tracked indices",
        ["tables", "day"],
        indices.store_tracked_closes,
    ),
    "index-history": Command(
        "all closes of the tracked indices", ["tables"], indices.store_tracked_history
    ),
    "group-indices": Command(
        "near-identical pairs, their groups and the unrelated indices",
        ["quotes", "threshold"],
        lambda quotes, threshold, outputs: indices.group_indices(
            indices.read_quote_files(outputs.spark, quotes), outputs, threshold
        ),
    ),
    "end-of-day": Command(
        "all of a date's API jobs, resumably",
        ["tables", "start", "day"],
        end_of_day.run_end_of_day,
    ),
    "refresh-bars": Command(
        "merge primary bars into the store by date",
        ["tables"],
        lambda tables, outputs: bar_stores.refresh_primary_store(
            tables.primary_bars, outputs
        ),
    ),
    "upsert-vendor-bars": Command(
        "merge export lines into the table of current rows",
        ["tables"],
        lambda tables, outputs: bar_stores.upsert_vendor_bars(
            tables.vendor_bars, outputs
        ),
    ),
    "merge-units": Command(
        "merge history responses into the current units and NAV",
        ["tables"],
        lambda tables, outputs: units.merge_responses(tables.series_responses, outputs),
    ),
    "merge-funds": Command(
        "merge the fund list into the stored records",
        ["tables"],
        funds.merge_fund_export,
    ),
    "consolidate": Command(
        "archive and landed bars as one history by year",
        ["archive", "tables"],
        lambda archive, tables, outputs: bar_stores.consolidate_history(
            archive, tables.primary_bars, outputs
        ),
    ),
    "panel": Command(
        "the research table by fund and day", ["tables"], research.store_fund_day_panel
    ),
    "backtest": Command(
        "monthly portfolios by past return",
        ["tables", "lookback_months", "portfolios"],
        research.run_momentum_backtest,
    ),
    "classify-funds": Command(
        "fit the category model and store its suggestions",
        ["tables"],
        research.classify_funds,
    ),
    "run": Command(
        "store the result of a named query",
        ["query", "tables"],
        lambda query, tables, outputs: outputs.table(query).replace(
            discover_queries()[query].run(tables.spark, tables.folder)
        ),
    ),
}

STREAMS = {
    "stream-daily-bars": Command(
        "keep the daily bars current",
        ["inbox", "tables"],
        bar_streams.daily_bars_stream,
    ),
    "stream-exports": Command(
        "load arriving GBK export files", ["inbox"], export_files_stream
    ),
    "stream-quotes": Command(
        "keep the board of latest closes and NAVs",
        ["inbox"],
        bar_streams.latest_quotes_stream,
    ),
    "stream-totals": Command(
        "keep the daily market totals", ["inbox"], bar_streams.market_totals_stream
    ),
    "stream-returns": Command(
        "keep the daily index returns", ["inbox"], index_returns_stream
    ),
    "stream-failures": Command(
        "count failed requests by hour", ["inbox"], request_failures_stream
    ),
    "stream-reconcile": Command(
        "match both feeds",
        ["vendor_inbox", "primary_inbox", "max_hours_apart"],
        reconcile_stream,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundmill", description="Daily market data for listed funds, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="list the named queries")
    options = _options()
    for name, command in (JOBS | STREAMS).items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        for option in command.options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **options[option])
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="folder for results"
        )
        if name in STREAMS:
            subparser.add_argument(
                "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a failed response prevented a day from being stored."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:<30}{query.purpose}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundmill").setLevel(logging.INFO)
    spark = build_session()
    command = (JOBS | STREAMS)[args.command]
    inputs = {option: getattr(args, option) for option in command.options}
    if "tables" in inputs:
        inputs["tables"] = LandedTables(spark, inputs["tables"])
    try:
        result = command.run(**inputs, outputs=Outputs(spark, args.output))
    except daily_bars.BlockedDayError as error:
        logger.error("Nothing was stored for %s", error)
        return 1

    if isinstance(result, Stream):
        if args.every:
            result.start(args.every).awaitTermination()
        else:
            result.catch_up()
    elif args.command == "end-of-day" or (args.command == "day-files" and args.only):
        result.show(truncate=False)
        return int(
            not result.where(
                result["status"].isin(end_of_day.FAILED, day_files.BLOCKED)
            ).isEmpty()
        )
    return 0
