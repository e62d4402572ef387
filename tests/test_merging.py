"""Tests for building and joining feed histories: edge cases, hot keys, and the number of scans over the bars."""

from datetime import date, timedelta
from functools import partialmethod

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from fundmill.jobs import bar_files, extracts
from fundmill.schemas import HISTORY_BAR, PRIMARY_BAR
from fundmill.sources.arrow_ipc import read_arrow
from fundmill.sources.landed import LandedTables
from fundmill.sources.landing import land_history_export
from fundmill.tasks import arrow_schema
from tests.comparison import assert_same_rows
from tests.plans import physical_plan
from tests.tables import to_arrow_bytes, create_landed_df, write_tables

DAY = date(2025, 2, 21)


def make_bar(code, close=1, dt=DAY, **extra_fields):
    return {"code": code, "dt": dt, "close": close, **extra_fields}


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


@pytest.fixture
def collected_plans(monkeypatch):
    """Capture the physical plan of every DataFrame collected to the driver."""
    plans = []

    def capture_plan(df, collect):
        plans.append(physical_plan(df))
        return collect(df)

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            ClassicDataFrame,
            name,
            partialmethod(capture_plan, getattr(ClassicDataFrame, name)),
        )
    return plans


@pytest.fixture
def arrow_feeds(spark, tmp_path):
    def write_feeds(vendor, primary):
        for name, rows, schema in (
            ("vendor", vendor, HISTORY_BAR),
            ("primary", primary, PRIMARY_BAR),
        ):
            (tmp_path / name).write_bytes(
                to_arrow_bytes(pa.Table.from_pylist(rows, arrow_schema(schema)), "zstd")
            )
        return str(tmp_path / "vendor"), str(tmp_path / "primary")

    return write_feeds


@pytest.fixture
def merge_landed(spark, outputs, tmp_path):
    def merge(vendor, primary):
        tables = LandedTables(
            spark,
            write_tables(tmp_path / "tables", vendor_bars=vendor, primary_bars=primary),
        )
        return bar_files.merge_feed_histories(
            tables.vendor_bars, tables.primary_bars, outputs
        )

    return merge


def test_arrow_join_does_not_materialise_its_inputs(arrow_feeds, outputs, stored_plans):
    assert (
        bar_files.merge_arrow_histories(
            *arrow_feeds([make_bar(1)], [make_bar(1)]), DAY, outputs
        ).count()
        == 1
    )
    (plan,) = stored_plans
    assert plan.count("MapInArrow") == 2 and "Join" in plan and "FileScan" not in plan


def test_arrow_join_fans_out_duplicates_and_excludes_null_keys_and_later_dates(
    arrow_feeds, outputs
):
    edge_cases = [
        make_bar(None),
        make_bar(2, close=None),
        make_bar(3, dt=None),
        make_bar(4, dt=DAY + timedelta(1)),
    ]
    vendor = [
        *edge_cases,
        make_bar(1, amount=5),
        make_bar(1, amount=5),
        make_bar(1),
        make_bar(5, close=2),
    ]
    primary = [
        *edge_cases,
        make_bar(1, trades_count=-1),
        make_bar(1, trades_count=7),
        make_bar(5),
    ]
    merged_df = bar_files.merge_arrow_histories(
        *arrow_feeds(vendor, primary), DAY, outputs
    )
    expected = [(1, amount, trades) for amount in (5, 5, None) for trades in (-1, 7)]
    assert_same_rows(merged_df.select("code", "amount", "trades_count"), expected)
    assert (
        bar_files.merge_arrow_histories(
            *arrow_feeds([], primary), DAY, outputs
        ).collect()
        == []
    )


def test_arrow_join_salts_hot_key(arrow_feeds, outputs, stored_plans):
    feeds = arrow_feeds(
        [make_bar(1)] * 20_000 + [make_bar(2)], [make_bar(1), make_bar(1), make_bar(2)]
    )
    merged_df = bar_files.merge_arrow_histories(*feeds, DAY, outputs)
    assert_same_rows(merged_df.groupBy("code").count(), [(1, 40_000), (2, 1)])
    assert "left_salt" in stored_plans[-1]


def test_arrow_join_fails_on_corrupt_non_key_column(arrow_feeds, outputs, tmp_path):
    feeds = arrow_feeds([make_bar(1)], [make_bar(1, adjfactor=1.0)])
    # Simulate corruption by zeroing the magic number of the last column's ZSTD frame.
    head, _, tail = (tmp_path / "primary").read_bytes().rpartition(b"\x28\xb5\x2f\xfd")
    (tmp_path / "primary").write_bytes(head + bytes(4) + tail)
    with pytest.raises(PythonException, match="ZSTD"):
        bar_files.merge_arrow_histories(*feeds, DAY, outputs)
    assert not list(tmp_path.glob("outputs/merged_bars-*"))


@pytest.mark.parametrize(
    "rows, named, accepted",
    [
        (
            [
                make_bar("000001"),
                make_bar("000001"),
                make_bar("000002", -1, DAY + timedelta(1)),
            ],
            DAY,
            [(1, DAY), (1, DAY)],
        ),
        ([make_bar("000001", dt=None), make_bar(None)], "undated", [(1, None)]),
        ([make_bar("footer")], "undated", []),
        ([], "undated", []),
    ],
)
def test_vendor_history_path_is_derived_from_valid_bars_without_extra_scan(
    spark, outputs, tmp_path, collected_plans, rows, named, accepted
):
    export = land_history_export(
        create_landed_df(spark, "vendor_bars", rows), str(tmp_path / "export")
    )
    path = bar_files.write_history_bars(export, outputs)
    assert not [plan for plan in collected_plans if "Aggregate" in plan]
    assert path.endswith(f"history_bars-until-{named}")
    assert_same_rows(read_arrow(spark, path, "code bigint, dt date"), accepted)
    assert outputs.quarantine("history_bars").read().count() == len(rows) - len(
        accepted
    )


def test_primary_history_is_cast_to_unsigned_without_extra_scan(
    spark, outputs, tmp_path, collected_plans
):
    rows = [
        make_bar(1, 2**32 - 1),
        make_bar(1, None),
        make_bar(None, dt=None),
        make_bar(2, 2**32),
        make_bar(3, volume=-1),
    ]
    path = extracts.write_unsigned_history(
        create_landed_df(spark, "primary_bars", rows), "history", outputs
    )
    assert not [plan for plan in collected_plans if "Aggregate" in plan]
    assert_same_rows(
        read_arrow(spark, path, "code bigint, close bigint"),
        [(1, 2**32 - 1), (1, None), (None, 1)],
    )
    (schema,) = {
        pa.ipc.open_file(file).schema
        for file in tmp_path.glob("outputs/history/*/*.arrow")
    }
    assert (schema.field("close").type, schema.field("volume").type) == (
        pa.uint32(),
        pa.uint64(),
    )
    assert_same_rows(
        outputs.quarantine("history").read().select("reason"),
        [("bad_close",), ("bad_volume",)],
    )


def test_quarantine_and_hot_key_detection_share_one_vendor_scan(
    merge_landed, stored_plans, collected_plans, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    merge_landed([make_bar("000001"), make_bar("footer")], [make_bar(1, 10_000)])
    assert "".join(stored_plans + collected_plans).count("vendor_bars.parquet") == 2


def test_landed_join_fans_out_duplicates_and_quarantines_invalid_rows_unchanged(
    spark, merge_landed, outputs
):
    invalid_rows = [
        make_bar(None),
        make_bar("footer", None, None),
        make_bar("000001", amount=-1),
        make_bar("000001", 1e9),
    ] * 100
    edge_cases = [
        make_bar("000001.SH"),
        make_bar("000001.SZ"),
        make_bar("000002", None),
        make_bar("000002", float("nan")),
        make_bar("000003", dt=None),
    ]
    primary = [
        make_bar(1, 10_000),
        make_bar(1, 10_000),
        make_bar(None, 10_000),
        make_bar(2, None),
        make_bar(3, 10_000, None),
    ]
    assert_same_rows(
        merge_landed(invalid_rows + edge_cases, primary).select("code", "close"),
        [(1, 10_000)] * 4,
    )
    rejected_df = outputs.quarantine("merged_bars").read()
    assert_same_rows(
        rejected_df.drop("reason"), create_landed_df(spark, "vendor_bars", invalid_rows)
    )
    assert_same_rows(
        rejected_df.groupBy("reason").count(),
        [("bad_code", 200), ("bad_amount", 100), ("bad_close", 100)],
    )


def test_landed_join_publishes_both_outputs_for_empty_history(
    merge_landed, outputs, tmp_path
):
    assert (
        merge_landed([], [make_bar(1)]).collect()
        == outputs.quarantine("merged_bars").read().collect()
        == []
    )
    assert (tmp_path / "outputs/merged_bars-until-undated").exists()


@pytest.mark.parametrize("vendor_copies, primary_copies", [(20_000, 2), (2, 20_000)])
def test_landed_join_salts_hot_key_on_either_side(
    merge_landed, stored_plans, vendor_copies, primary_copies
):
    assert (
        merge_landed(
            [make_bar("000001")] * vendor_copies, [make_bar(1, 10_000)] * primary_copies
        ).count()
        == 40_000
    )
    assert any("left_salt" in plan for plan in stored_plans)
