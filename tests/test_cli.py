from datetime import date

import pyarrow as pa
import pytest

from fundmill import cli
from fundmill.jobs.bar_files import write_history_bars
from fundmill.jobs.outputs import Outputs
from fundmill.queries.defaults import AS_OF, HISTORY_START
from fundmill.schemas import PRIMARY_COLUMNS
from fundmill.sources import landing
from fundmill.sources.arrow_ipc import read_arrow, write_arrow
from fundmill.sources.landed import LandedTables
from fundmill.sources.stored import distinct_days
from fundmill.workspace import run_concurrently
from tests.comparison import assert_same_rows
from tests.tables import ARCHIVE_SCHEMA, to_arrow_bytes


def run(command, **options):
    return cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_every_command_runs(spark, hostile_folder, tmp_path):
    tables = LandedTables(spark, hostile_folder)
    input_dir = str(tmp_path / "inputs")
    exports = {
        "history-bars": landing.land_history_export(
            tables.vendor_bars, f"{input_dir}/history"
        ),
        "splice-history": landing.land_files(
            tables.supplement_files, f"{input_dir}/supplement", "csv"
        ),
        "reconcile": landing.land_day_export(tables.day_export, f"{input_dir}/day"),
        "master-from-export": landing.land_fund_export(
            tables.fund_export, f"{input_dir}/funds"
        ),
    }
    exports |= {
        "build-history": exports["history-bars"],
        "load-fund-exports": exports["master-from-export"],
    }
    shared_options = {
        "vendor": write_history_bars(
            exports["history-bars"], Outputs(spark, input_dir)
        ),
        "tables": hostile_folder,
        "primary": write_arrow(
            tables.primary_bars.select(*PRIMARY_COLUMNS), input_dir, "primary"
        ),
        "quotes": write_arrow(tables.index_quotes, input_dir, "quotes"),
        "archive": landing.land_files(
            tables.arrow_files, f"{input_dir}/archive", "arrow"
        ),
        **{
            inbox: f"{input_dir}/{inbox}"
            for inbox in ("inbox", "vendor_inbox", "primary_inbox")
        },
        "day": AS_OF,
        "start": HISTORY_START,
        "query": "idle_spells",
    }

    def make_command_runner(name, command):
        available_options = shared_options | {
            "export": exports.get(name),
            "history": shared_options["primary"],
        }
        options = {
            option: available_options[option]
            for option in command.options
            if option in available_options
        }
        return lambda: (
            name,
            run(name, output=tmp_path / name, **options),
            (tmp_path / name).exists(),
        )

    commands = cli.JOBS | cli.STREAMS
    results = run_concurrently(
        spark, *(make_command_runner(*command) for command in commands.items())
    )
    assert results == [(name, 0, True) for name in commands]


def test_reconcile_resets_zero_volume_turnover_only_in_history_mode(spark, tmp_path):
    bars = [
        {"code": code, "dt": date(2025, 2, 7), "close": 26750, "volume": 0}
        for code in (510050, 510051)
    ]
    (tmp_path / "primary.ipc").write_bytes(
        to_arrow_bytes(pa.Table.from_pylist(bars, ARCHIVE_SCHEMA))
    )
    # Synthetic exports in which the second fund's close differs from the primary feed by one unit (0.0001).
    closes = {"510050.SH": "2.675", "510051.SH": "2.6751"}
    lines_by_mode = {
        "single": [
            "header",
            *(
                f"{code}\tname\t{close}\t1,234.5\t2.6741"
                for code, close in closes.items()
            ),
        ],
        "all": ["代码,收盘价(元),日期,换手率(%),单位净值(元)"]
        + [
            f"{code},{close},2025-02-07,1234.5,2.6741" for code, close in closes.items()
        ],
    }
    for mode, name, turnover in [
        ("single", "day-2025-02-07", 1234.5),
        ("all", "history-until-2025-02-07", 0.0),
    ]:
        (tmp_path / mode).write_text("\n".join(lines_by_mode[mode]), "gbk")
        run(
            "reconcile",
            export=tmp_path / mode,
            primary=tmp_path / "primary.ipc",
            mode=mode,
            output=tmp_path,
        )
        reconciled_df = read_arrow(spark, str(tmp_path / f"reconciled_{name}"))
        assert_same_rows(
            reconciled_df.select("code", "turnover", "netvalue"),
            [(510050, turnover, 26741)],
        )


def test_merge_feeds_accepts_history_bars_output(spark, tmp_path):
    days = [date(2025, 2, 7), date(2025, 2, 10)]
    bars = [
        {"code": 510050, "dt": day, "close": 26750, "trades_count": 9} for day in days
    ]
    (tmp_path / "primary.ipc").write_bytes(
        to_arrow_bytes(pa.Table.from_pylist(bars, ARCHIVE_SCHEMA))
    )
    (tmp_path / "export").write_text(
        "\n".join(["header", *(f"510050.SH,,{day},,,,,2.675,,,1.5" for day in days)])
    )
    run("history-bars", export=tmp_path / "export", output=tmp_path)
    vendor_path = tmp_path / f"history_bars-until-{days[1]}"
    run(
        "merge-feeds",
        vendor=vendor_path,
        primary=tmp_path / "primary.ipc",
        day=days[0],
        output=tmp_path,
    )
    merged_df = read_arrow(spark, str(tmp_path / f"merged_bars-{days[0]}"))
    assert_same_rows(
        merged_df.select("dt", "turnover", "trades_count"), [(days[0], 1.5, 9)]
    )


@pytest.mark.parametrize(
    ("command", "options"),
    [("daily-bars", {}), ("end-of-day", {"start": HISTORY_START})],
)
def test_blocked_day_returns_nonzero_exit_code(
    spark, hostile_folder, tmp_path, command, options
):
    day = distinct_days(
        LandedTables(spark, hostile_folder).snapshot_responses.where("error_code != 0")
    )[0]
    assert run(command, tables=hostile_folder, day=day, output=tmp_path, **options) == 1


def test_queries_are_listed_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    assert "such as suspensions" in capsys.readouterr().out
