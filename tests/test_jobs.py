"""Tests for job outputs, quarantine, idempotent reruns and recovery after interruption."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from fundmill.jobs import (
    bar_files,
    bar_stores,
    daily_bars,
    end_of_day,
    funds,
    indices,
    research,
    units,
)
from fundmill.jobs.day_files import publish_day_files
from fundmill.jobs.histories import add_to_spliced_history
from fundmill.plans.histories import SPLICED_BAR_SCHEMA
from fundmill.plans.indices import pivot_selected_closes
from fundmill.plans.performance import corporate_actions
from fundmill.queries import bars as bar_queries
from fundmill.queries import funds as fund_queries
from fundmill.queries import sql
from fundmill.queries.catalog import discover_queries
from fundmill.queries.defaults import AS_OF, HISTORY_START, split_by_landing_time
from fundmill.queries.end_of_day import END_OF_DAY_RUN_SQL
from fundmill.queries.units import MERGE_UNITS_NAV_RETRIES_SQL
from fundmill.sources import arrow_ipc, landing
from fundmill.sources.landed import LandedTables
from fundmill.sources.stored import DatePartitionedTable, distinct_days
from tests.comparison import (
    arrow_rows,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.tables import create_landed_df, write_tables

CURRENT_PRIMARY_SQL = f"SELECT * EXCLUDE (landed_at) FROM {sql.PRIMARY_BARS}"


@pytest.fixture
def tables(spark, hostile_folder):
    return LandedTables(spark, hostile_folder)


@pytest.fixture
def blocked_days(tables):
    return distinct_days(tables.snapshot_responses.where("error_code != 0"))


def files(outputs, pattern):
    return sorted(Path(outputs.root).glob(pattern))


def read_quarantine_reasons(outputs, name):
    return {
        row.reason for row in outputs.quarantine(name).read().select("reason").collect()
    }


def test_history_bar_and_quarantine_counts_sum_to_export_count(
    tables, outputs, tmp_path
):
    export_path = landing.land_history_export(
        tables.vendor_bars, str(tmp_path / "export")
    )
    header = (
        next((tmp_path / "export").glob("part-*"))
        .read_text("gbk")
        .splitlines()[0]
        .split(",")
    )
    assert (len(header), header[0], header[-1]) == (13, "代码", "")

    bars = bar_files.build_history_bars(export_path, outputs)
    assert files(
        outputs, f"history_bars-until-{distinct_days(bars)[-1]}/v000001/*.arrow"
    )
    assert (
        bars.count() + outputs.quarantine("history_bars").read().count()
        == tables.vendor_bars.count()
    )
    assert read_quarantine_reasons(outputs, "history_bars") >= {
        "bad_code",
        "bad_close",
        "bad_amount",
    }


def test_consolidate_history_partitions_by_year_and_quarantines_invalid_input(
    tables, outputs, tmp_path
):
    archive_path = landing.land_files(
        tables.arrow_files, str(tmp_path / "archive"), "arrow"
    )
    bar_stores.consolidate_history(archive_path, tables.primary_bars, outputs)
    assert {path.name for path in files(outputs, "bar_history/v000001/year=*")} >= {
        "year=2024",
        "year=2025",
    }
    assert read_quarantine_reasons(outputs, "bar_history") >= {
        "no_key",
        "bad_amount",
        "Not an Arrow file",
    }


def test_master_files_preserve_row_order_and_whitespace(spark, sample_folder, outputs):
    master = collect_rows(
        funds.build_master_from_feed(LandedTables(spark, sample_folder), AS_OF, outputs)
    )
    lines = [
        line
        for path in files(outputs, "fund_master-*/v*/*.csv")
        for line in csv.DictReader(path.open())
    ]
    assert [(int(line["position"]), line["name"]) for line in lines] == [
        (row[0], row[2]) for row in sorted(master)
    ]
    assert any(line["name"].startswith(" ") for line in lines)

    (code_list_path,) = files(outputs, "fund_codes-*/v*/codes.json")
    expected = sorted(
        arrow_rows(run_sql(fund_queries.FUND_CODE_LIST_SQL, sample_folder))
    )
    assert json.loads(code_list_path.read_text()) == [code for _, code in expected]


def test_unparseable_maturity_date_is_quarantined(spark, large_folder, outputs):
    funds.build_active_universe(LandedTables(spark, large_folder), AS_OF, outputs)
    rejected = outputs.quarantine(f"active_universe-etf_all-{AS_OF}").read()
    assert {row.maturity_text for row in rejected.collect()} == {
        "",
        "待定",
        "2025-02-30",
    }


def test_merge_fund_export_is_idempotent(tables, outputs):
    funds.merge_fund_export(tables, outputs)
    initial_df = outputs.table("fund_records").read()
    assert {
        row.action for row in funds.merge_fund_export(tables, outputs).collect()
    } == {"kept", "unchanged"}
    assert_same_rows(outputs.table("fund_records").read(), initial_df)


def test_blocked_day_writes_nothing(tables, outputs, blocked_days):
    with pytest.raises(daily_bars.BlockedDayError):
        daily_bars.build_daily_bars(tables, blocked_days[0], outputs)
    assert not Path(outputs.root).exists()
    assert (
        bar_queries.daily_bars(tables.spark, tables.folder, blocked_days[0]).collect()
        == []
    )


def test_backfill_resumes_after_interruption_and_rerun_is_noop(
    tables, outputs, stop_at, blocked_days
):
    stop_at(DatePartitionedTable, "replace_periods", call=2)
    with pytest.raises(InterruptedError):
        daily_bars.backfill_daily_bars(tables, outputs, days_per_step=4)
    partial_run_files = files(outputs, "daily_bars/*/year=*/*/*.parquet")

    bars = daily_bars.backfill_daily_bars(tables, outputs)
    assert_matches_sql(bars, bar_queries.DAILY_BARS_BACKFILL_SQL, tables.folder)
    full_run_files = files(outputs, "daily_bars/*/year=*/*/*.parquet")
    assert partial_run_files and set(partial_run_files) < set(full_run_files)
    assert distinct_days(outputs.report("blocked_days").read()) == blocked_days

    all_paths = files(outputs, "**/*")
    daily_bars.backfill_daily_bars(tables, outputs)
    assert files(outputs, "**/*") == all_paths
    daily_bars.build_daily_bars(tables, AS_OF, outputs)
    changed_files = set(full_run_files) ^ set(
        files(outputs, "daily_bars/*/year=*/*/*.parquet")
    )
    assert {path.parent.name for path in changed_files} == {f"day={AS_OF}"}


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(tables, outputs):
    initial_load, incremental_load = split_by_landing_time(
        tables.primary_bars.where("code IS NOT NULL")
    )
    store = bar_stores.primary_store(outputs)
    bar_stores.refresh_primary_store(initial_load, outputs)
    files_before = set(store.read().inputFiles())

    for _ in range(2):
        bar_stores.refresh_primary_store(incremental_load, outputs)
        assert_matches_sql(store.read(), CURRENT_PRIMARY_SQL, tables.folder)
    files_after = set(store.read().inputFiles())
    assert files_before & files_after
    assert {Path(uri).parent.name for uri in files_before ^ files_after} == {
        f"day={day}" for day in distinct_days(incremental_load)
    }


def test_upsert_counts_each_delivery_once_across_overlapping_and_interrupted_loads(
    tables, outputs, stop_at
):
    initial_df = bar_stores.upsert_vendor_bars(
        tables.vendor_bars.where("row_id % 3 = 0"), outputs
    )
    stop_at(DatePartitionedTable, "replace_periods")
    with pytest.raises(InterruptedError):
        bar_stores.upsert_vendor_bars(tables.vendor_bars, outputs)
    assert_same_rows(outputs.table("vendor_bars").read(), initial_df)

    for load_filter in ("row_id > 400", "row_id < 500", "row_id > 400"):
        merged = bar_stores.upsert_vendor_bars(
            tables.vendor_bars.where(load_filter), outputs
        )
    assert_matches_sql(merged, bar_queries.UPSERT_VENDOR_BARS_SQL, tables.folder)
    assert read_quarantine_reasons(outputs, "vendor_bars-load-1") == {
        "bad_code",
        "no_date",
    }


def test_merge_responses_is_order_independent_and_idempotent(tables, outputs):
    initial_load, incremental_load = split_by_landing_time(tables.series_responses)
    for load in (incremental_load, initial_load, incremental_load):
        merged = units.merge_responses(load, outputs)
    assert_matches_sql(merged, MERGE_UNITS_NAV_RETRIES_SQL, tables.folder)


def response(code, error_code, kind="units", end=AS_OF):
    payload = (
        {}
        if error_code
        else {"times": [AS_OF, HISTORY_START], "float_unit": [2.0, 1.0]}
    )
    request = {
        "code": code,
        "request_kind": kind,
        "start_dt": HISTORY_START,
        "end_dt": end,
    }
    return {**request, **payload, "error_code": error_code}


def read_json_outputs(outputs, pattern):
    return {
        path.stem: json.loads(path.read_text())
        for path in files(outputs, f"{pattern}/v*/[!_]*.json")
    }


def test_build_history_sorts_rows_and_writes_failed_codes_only_on_failure(
    spark, outputs
):
    rows = [
        response("000002.OF", 0),
        response("000001.OF", 0),
        *(response(code, 5, "units_nav") for code in "bab"),
    ]
    responses = create_landed_df(spark, "series_responses", rows)
    history = collect_rows(
        units.build_history(responses, "units", HISTORY_START, AS_OF, outputs)
    )
    assert history == [
        (code, *point)
        for code in (1, 2)
        for point in [(HISTORY_START, 1.0), (AS_OF, 2.0)]
    ]
    assert (
        collect_rows(
            units.build_history(
                responses, "units", HISTORY_START, AS_OF, outputs, ["000002.OF"]
            )
        )
        == history[2:]
    )
    assert units.build_history(
        responses, "units_nav", HISTORY_START, AS_OF, outputs
    ).isEmpty()
    assert read_json_outputs(outputs, "failed_codes/*") == {
        f"units_nav_history-{HISTORY_START}-{AS_OF}": ["a", "b"]
    }


def test_retry_lists_are_written_per_request_kind_and_date_range(spark, outputs):
    rows = [response("b", 5), response("a", 5), response("c", 0), response("c", 5)]
    rows += [response("a", 0, end=date(2024, 6, 30)), response("c", 5, "units_nav")]
    units.write_retry_lists(create_landed_df(spark, "series_responses", rows), outputs)
    date_range = f"{HISTORY_START}-{AS_OF}"
    assert read_json_outputs(outputs, "codes_to_retry") == {
        f"units-{date_range}": ["a", "b"],
        f"units_nav-{date_range}": ["c"],
    }


def test_end_of_day_reruns_only_unfinished_jobs_after_interruption(
    tables, outputs, stop_at
):
    stop_at(indices, "store_tracked_closes")
    with pytest.raises(InterruptedError):
        end_of_day.run_end_of_day(tables, HISTORY_START, AS_OF, outputs)
    files_before = files(outputs, "**/part-*")

    report = end_of_day.run_end_of_day(tables, HISTORY_START, AS_OF, outputs)
    assert_matches_sql(report, END_OF_DAY_RUN_SQL, tables.folder)
    changed_files = set(files_before) ^ set(files(outputs, "**/part-*"))
    assert {path.parent.parent.name for path in changed_files} == {
        f"tracked_index_closes-{AS_OF}"
    }


def test_end_of_day_runs_other_jobs_when_daily_bars_are_blocked(
    tables, outputs, blocked_days
):
    report = end_of_day.run_end_of_day(tables, HISTORY_START, blocked_days[0], outputs)
    assert_same_rows(
        report.where("status != 'done'"), [("daily_bars", blocked_days[0], "failed", 0)]
    )


def test_tracked_indices_without_closes_are_reported(spark, large_folder, outputs):
    history = indices.store_tracked_history(LandedTables(spark, large_folder), outputs)
    missing_closes_df = outputs.report("tracked_indices_without_closes").read()
    assert (
        not missing_closes_df.isEmpty()
        and missing_closes_df.join(history, "index_code").isEmpty()
    )


def test_stored_code_list_matches_close_matrix_column_order(tables, outputs):
    matrix = indices.store_close_matrix(tables.index_quotes, outputs)
    codes = [
        code
        for _, code in sorted(collect_rows(outputs.table("close_matrix/codes").read()))
    ]
    pivoted_df = pivot_selected_closes(tables.index_quotes, codes)
    assert pivoted_df.columns == ["dt", *codes]
    assert_same_rows(
        pivoted_df, [(day, *closes) for day, closes, _ in collect_rows(matrix)]
    )


def test_quarantined_vendor_rows_preserve_raw_values(tables, outputs):
    violations_df = research.quarantine_vendor_bars(tables, outputs)
    raw_df = tables.vendor_bars.join(violations_df, "row_id", "left_semi")
    assert_same_rows(outputs.quarantine("vendor_bars").read().drop("fields"), raw_df)


@pytest.mark.parametrize(
    "name",
    ["reconcile_history", "reconcile_day", "scan_arrow_ipc", "consolidate_bar_history"],
)
def test_each_arrow_input_is_decoded_once(
    spark, hostile_folder, monkeypatch, tmp_path, name
):
    original_decode = arrow_ipc._decode
    log_path = tmp_path / "decoded"

    def decode_spy(split, *args):
        yield from original_decode(split, *args)
        with log_path.open("a") as log_file:
            log_file.write(f"{split['uri']} {split['part']}\n")

    monkeypatch.setattr(arrow_ipc, "_decode", decode_spy)
    discover_queries()[name].run(spark, hostile_folder).collect()
    decoded_splits = [
        line for line in log_path.read_text().splitlines() if "/inbox/" in line
    ]
    assert len(decoded_splits) == len(set(decoded_splits)) > 0


def test_end_of_day_rebuilds_history_when_start_date_changes(tables, outputs):
    end_of_day.run_end_of_day(tables, AS_OF, AS_OF, outputs)
    report = end_of_day.run_end_of_day(tables, HISTORY_START, AS_OF, outputs)
    assert_matches_sql(report, END_OF_DAY_RUN_SQL, tables.folder)
    assert (
        len(files(outputs, "units_nav_history-*")) == 2
        and len(files(outputs, "daily_bars/v*")) == 1
    )


def test_backfill_excludes_day_blocked_by_late_arriving_failure(
    tables, outputs, monkeypatch
):
    assert AS_OF in distinct_days(daily_bars.backfill_daily_bars(tables, outputs))
    failure = create_landed_df(
        tables.spark,
        "snapshot_responses",
        [{"response_id": 10**6, "dt": AS_OF, "error_code": 5}],
    )
    monkeypatch.setitem(
        vars(tables), "snapshot_responses", tables.snapshot_responses.union(failure)
    )
    expected = f"{bar_queries.DAILY_BARS_BACKFILL_SQL} AND dt <> {sql.DAY}"
    assert_matches_sql(
        daily_bars.backfill_daily_bars(tables, outputs), expected, tables.folder
    )


def test_reconcile_day_writes_separate_quarantine_per_day(spark, outputs, tmp_path):
    days = [date(2025, 2, 20), date(2025, 2, 21)]
    for day in days:
        (tmp_path / "export").write_text(f"header\nfooter of {day}\t\t1")
        primary_path = arrow_ipc.write_arrow(
            create_landed_df(spark, "primary_bars", [{"dt": day}]),
            str(tmp_path),
            "primary",
        )
        bar_files.reconcile_day(str(tmp_path / "export"), primary_path, outputs)
    rejected = [
        outputs.quarantine(f"reconciled_day-{day}").read().first().code for day in days
    ]
    assert rejected == [f"footer of {day}" for day in days]


def test_small_split_is_not_classified_as_payout(spark):
    factors = [1.0, 1.0, 1.25, 2.5, 1.0, 1.0625]
    rows = [
        {"code": 1, "dt": date(2025, 2, 1 + n), "close": 17_000, "adjfactor": f}
        for n, f in enumerate(factors)
    ]
    bars = create_landed_df(spark, "primary_bars", rows)
    expected = [
        (1.25, "doubtful", None),
        (2.0, "split", None),
        (0.4, "merger", None),
        (1.0625, "payout", 0.1),
    ]
    assert_same_rows(
        corporate_actions(bars).select("factor_ratio", "kind", "payout_per_unit"),
        expected,
    )
    assert (
        corporate_actions(bars, min_split_ratio=1.2).where("kind = 'split'").count()
        == 2
    )


def test_day_files_are_readable_by_pyarrow_and_rerun_overwrites_only_target_day(
    tables, outputs, tmp_path, blocked_days
):
    report = {row.dt: row for row in publish_day_files(tables, outputs).collect()}
    original_contents = {file: file.read_bytes() for file in files(outputs, "20*/*")}
    assert len(original_contents) == len(report) - len(blocked_days)
    path = Path(outputs.path(report[AS_OF].path))
    bars = pa.ipc.open_file(original_contents[path]).read_all()
    assert arrow_rows(bars) == sorted(
        arrow_rows(run_sql(bar_queries.DAILY_BARS_SQL, tables.folder))
    )
    assert [str(bars[name].type) for name in ("code", "netvalue", "volume")] == [
        "uint32",
        "uint32",
        "uint64",
    ]

    no_quotes_folder = write_tables(
        tmp_path / "tables",
        snapshot_responses=[{"dt": AS_OF}, {"dt": date(2025, 2, 20)}],
    )
    assert (
        publish_day_files(LandedTables(tables.spark, no_quotes_folder), outputs, AS_OF)
        .first()
        .bars
        == 0
    )
    assert pa.ipc.open_file(path).read_all() == bars.slice(0, 0)
    assert [
        file
        for file in files(outputs, "20*/*")
        if file.read_bytes() != original_contents[file]
    ] == [path]


def test_daily_bars_take_precedence_in_spliced_history_regardless_of_load_order(
    spark, outputs
):
    def upsert_bars(origin, closes):
        rows = [
            (code, AS_OF, *[None] * 4, close, *[None] * 7, origin)
            for code, close in closes.items()
        ]
        history_df = add_to_spliced_history(
            spark.createDataFrame(rows, SPLICED_BAR_SCHEMA), outputs
        )
        return sorted(collect_rows(history_df.select("code", "close", "origin")))

    upsert_bars("daily", {1: 5})
    assert (
        upsert_bars("history", {1: 7, 2: 7})
        == upsert_bars("daily", {1: 5})
        == [(1, 5, "daily"), (2, 7, "history")]
    )
    assert upsert_bars("daily", {1: None}) == [(1, None, "daily"), (2, 7, "history")]
