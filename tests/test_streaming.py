"""Tests that streaming results match batch results despite out-of-order rows and interrupted micro-batches."""

import os
import time
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fundmill.functions.text import parse_delivery_number
from fundmill.jobs.outputs import Outputs
from fundmill.queries import streams as stream_queries
from fundmill.sources.landed import LandedTables
from fundmill.sources.landing import land_files
from fundmill.sources.stored import DatePartitionedTable, StoredTable
from fundmill.streaming import bars, index_returns
from fundmill.streaming.export_files import export_files_stream
from fundmill.streaming.index_returns import index_returns_stream
from fundmill.streaming.reconcile import reconcile_stream
from fundmill.streaming.replay import replay_rows
from fundmill.streaming.request_failures import request_failures_stream
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import BASE_LANDED_AT, create_landed_df

DAY = date(2025, 2, 21)


@pytest.fixture
def tables(spark, hostile_folder):
    return LandedTables(spark, hostile_folder)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def run_with_stop(inbox, stop_at):
    """Ingest a table in two arbitrary batches, failing the second at the given call and then restarting the stream.

    The second batch's files are backdated by 30 days to simulate files moved in from an archive.
    """

    def run(
        stream,
        df,
        *failure_point,
        deliver=lambda batch_df: batch_df.write.parquet(inbox, mode="append"),
    ):
        in_first_batch = F.hash(df.columns[0]) > 0
        deliver(df.where(in_first_batch))
        stream.catch_up()
        existing_files = set(Path(inbox).iterdir())
        month_ago = time.time() - timedelta(30).total_seconds()
        deliver(df.where(~in_first_batch))
        for file in set(Path(inbox).iterdir()) - existing_files:
            os.utime(file, (month_ago, month_ago))
        stop_at(*failure_point)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            stream.catch_up()
        stream.catch_up()
        stream.catch_up()
        return stream.result()

    return run


def ingest_batch(spark, stream, inbox, table, rows):
    create_landed_df(spark, table, rows).write.parquet(inbox, mode="append")
    stream.catch_up()


def get_second_write_partition_dates(outputs, table_name):
    partition_dirs = Path(outputs.path(table_name)).glob("v000002/year=*/day=*")
    return {
        date.fromisoformat(path.name.removeprefix("day=")) for path in partition_dirs
    }


def test_daily_bars(tables, outputs, inbox, run_with_stop):
    stream = bars.daily_bars_stream(inbox, tables, outputs)
    result_df = run_with_stop(
        stream, tables.snapshot_responses, DatePartitionedTable, "replace_periods", 2
    )
    assert_matches_sql(result_df, stream_queries.STREAM_DAILY_BARS_SQL, tables.folder)
    rejected_rows = [
        row
        for batch_id in (0, 1)
        for row in outputs.quarantine(f"daily_bars-batch-{batch_id}").read().collect()
    ]
    assert {row.reason for row in rejected_rows} > {"failed", "uneven"}


def test_market_totals(tables, outputs, inbox, run_with_stop):
    stream = bars.market_totals_stream(inbox, outputs)
    result_df = run_with_stop(stream, tables.primary_bars, StoredTable, "replace")
    assert_matches_sql(
        result_df, stream_queries.STREAM_MARKET_TOTALS_SQL, tables.folder
    )


def test_latest_quotes(tables, outputs, inbox, run_with_stop):
    result_df = run_with_stop(
        bars.latest_quotes_stream(inbox, outputs),
        tables.vendor_bars,
        StoredTable,
        "replace",
    )
    assert_matches_sql(
        result_df, stream_queries.STREAM_LATEST_QUOTES_SQL, tables.folder
    )


def test_index_returns(tables, outputs, inbox, run_with_stop):
    result_df = run_with_stop(
        index_returns_stream(inbox, outputs),
        tables.index_quotes,
        DatePartitionedTable,
        "replace_periods",
        2,
    )
    assert_matches_sql(
        result_df, stream_queries.STREAM_INDEX_RETURNS_SQL, tables.folder
    )


def test_request_failures(tables, outputs, inbox, run_with_stop):
    stream = request_failures_stream(inbox, outputs)
    result_df = run_with_stop(
        stream, tables.series_responses, DatePartitionedTable, "replace_periods", 2
    )
    assert_matches_sql(
        result_df, stream_queries.STREAM_REQUEST_FAILURES_SQL, tables.folder
    )


def test_export_files(tables, outputs, inbox, run_with_stop):
    stream = export_files_stream(inbox, outputs)
    files_df = tables.supplement_files
    result_df = run_with_stop(
        stream,
        files_df,
        Outputs,
        "set_aside",
        deliver=lambda batch_df: land_files(batch_df, inbox, "csv"),
    )
    assert_same_rows(
        result_df.withColumn("file", parse_delivery_number("file")),
        brute_force.stream_export_files(tables.folder),
    )
    quarantine_dfs = (
        outputs.quarantine(f"supplement_rows-{part}").read()
        for part in ("batch-1", "empty")
    )
    reasons = {
        row.reason for rejected_df in quarantine_dfs for row in rejected_df.collect()
    }
    assert reasons >= {"empty", "missing_column", "bad_code", "unreadable_dt"}


def test_retracted_close_recomputes_next_return_months_later(spark, outputs, inbox):
    stream = index_returns_stream(inbox, outputs)

    def ingest_quotes(*quotes):
        rows = [
            {"index_code": code, "dt": date(2024, month, 1), "close": close}
            for code, month, close in quotes
        ]
        row_id_offset = len(list(Path(inbox).glob("*.parquet"))) * 100
        batch_df = create_landed_df(spark, "index_quotes", rows).withColumn(
            "row_id", F.col("row_id") + row_id_offset
        )
        batch_df.write.parquet(inbox, mode="append")
        stream.catch_up()
        return (
            stream.result()
            .where("index_code = 'A'")
            .select(F.month("dt"), F.month("previous_dt"), "daily_return")
        )

    returns_df = ingest_quotes(
        ("A", 1, 100.0), ("B", 2, 1.0), ("B", 3, 1.0), ("A", 4, 200.0), ("A", 9, 300.0)
    )
    assert_same_rows(returns_df, [(1, None, None), (4, 1, 1.0), (9, 4, 0.5)])
    assert_same_rows(ingest_quotes(("A", 4, None)), [(1, None, None), (9, 1, 2.0)])


def test_late_quote_recomputes_two_returns_and_rewrites_their_partitions(
    spark, outputs, inbox, monkeypatch
):
    days = [DAY + timedelta(offset) for offset in range(20)]
    stream = index_returns_stream(inbox, outputs)
    quotes = [
        {"index_code": code, "dt": day, "close": 1.0} for code in "BC" for day in days
    ]
    quotes += [
        {"index_code": "A", "dt": days[0], "close": 1.0},
        {"index_code": "A", "dt": days[19], "close": 3.0},
    ]
    ingest_batch(spark, stream, inbox, "index_quotes", quotes)

    recomputed_dfs = []
    recompute = index_returns.renewed_returns
    monkeypatch.setattr(
        index_returns,
        "renewed_returns",
        lambda *args: recomputed_dfs.append(recompute(*args)) or recomputed_dfs[-1],
    )
    ingest_batch(
        spark,
        stream,
        inbox,
        "index_quotes",
        [{"row_id": 99, "index_code": "A", "dt": days[9], "close": 2.0}],
    )
    assert_same_rows(
        *recomputed_dfs,
        [("A", days[9], 2.0, days[0], 1.0), ("A", days[19], 3.0, days[9], 0.5)],
    )
    assert get_second_write_partition_dates(outputs, "index_returns") == {
        days[9],
        days[19],
    }
    assert stream.result().count() == 43


def test_late_bar_rewrites_one_partition(spark, outputs, inbox):
    days = [DAY + timedelta(offset) for offset in range(4)]
    stream = bars.market_totals_stream(inbox, outputs)
    ingest_batch(
        spark, stream, inbox, "primary_bars", [{"code": 1, "dt": day} for day in days]
    )
    ingest_batch(
        spark, stream, inbox, "primary_bars", [{"row_id": 99, "code": 2, "dt": days[1]}]
    )
    assert get_second_write_partition_dates(outputs, "current_primary_bars") == {
        days[1]
    }
    assert_same_rows(stream.result().select("dt", "funds"), zip(days, [1, 2, 1, 1]))


def test_feeds_join_within_sixty_days_without_duplicating_hot_key_matches(
    spark, outputs
):
    max_delay = timedelta(hours=1440)
    epsilon = timedelta(microseconds=1)
    delays = [-max_delay - epsilon, -max_delay, max_delay, max_delay + epsilon]
    vendor = [
        {"code": "000001.SH", "landed_at": BASE_LANDED_AT + delay} for delay in delays
    ]
    vendor += [{"code": "000002.SH"}] * 20_000
    primary = [{"code": 1, "landed_at": BASE_LANDED_AT}] + [{"code": 2}] * 2
    vendor_fields = {"dt": DAY, "close": 1.0}
    primary_fields = {"dt": DAY, "close": 10_000}
    feeds = {
        outputs.path("vendor"): create_landed_df(
            spark, "vendor_bars", [row | vendor_fields for row in vendor]
        ),
        outputs.path("primary"): create_landed_df(
            spark, "primary_bars", [row | primary_fields for row in primary]
        ),
    }
    matched_df = replay_rows(reconcile_stream(*feeds, outputs), feeds)
    hot_key_pairs = [
        (primary_id, vendor_id)
        for primary_id in range(2, 4)
        for vendor_id in range(5, 20_005)
    ]
    assert_same_rows(
        matched_df.select("primary_row_id", "vendor_row_id"),
        [(1, 2), (1, 3), *hot_key_pairs],
    )
    assert (
        matched_df.where("code = 2").select(F.input_file_name()).distinct().count() > 1
    )


def test_very_late_row_is_joined_reading_only_batches_in_range(
    spark, outputs, monkeypatch
):
    vendor_path = outputs.path("vendor")
    primary_path = outputs.path("primary")
    stream = reconcile_stream(vendor_path, primary_path, outputs)
    for day, landed_at in [
        (DAY, BASE_LANDED_AT),
        (DAY, BASE_LANDED_AT + timedelta(200)),
        (DAY + timedelta(1), BASE_LANDED_AT),
    ]:
        ingest_batch(
            spark,
            stream,
            primary_path,
            "primary_bars",
            [{"code": 1, "dt": day, "close": 10_000, "landed_at": landed_at}],
        )

    scanned_parts = set()
    original_read_parts = StoredTable.read_parts
    monkeypatch.setattr(
        StoredTable,
        "read_parts",
        lambda table, names: scanned_parts.update(names)
        or original_read_parts(table, names),
    )
    ingest_batch(
        spark,
        stream,
        vendor_path,
        "vendor_bars",
        [{"code": "000001.SH", "dt": DAY, "close": 1.0}],
    )
    assert stream.result().count() == 1 and scanned_parts == {"batch-0", "batch-3"}


def test_reconcile(tables, outputs, inbox, run_with_stop):
    tables.primary_bars.write.parquet(outputs.path("primary"))
    stream = reconcile_stream(inbox, outputs.path("primary"), outputs)
    result_df = run_with_stop(stream, tables.vendor_bars, StoredTable, "append", 2)
    assert_matches_sql(result_df, stream_queries.STREAM_RECONCILE_SQL, tables.folder)


def test_result_is_readable_while_stream_is_active(tables, outputs, inbox):
    tables.vendor_bars.write.parquet(inbox)
    stream = bars.latest_quotes_stream(inbox, outputs)
    query = stream.start("1 second")
    try:
        query.processAllAvailable()
        assert_matches_sql(
            stream.result(), stream_queries.STREAM_LATEST_QUOTES_SQL, tables.folder
        )
        assert query.isActive
    finally:
        query.stop()
