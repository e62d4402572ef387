"""Tests that predicate pushdown on Arrow files matches a regular filter and skips decoding pruned data."""

import json
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundmill import cli
from fundmill.jobs import bar_files, extracts
from fundmill.jobs.outputs import Outputs
from fundmill.operators import ordering
from fundmill.sources import arrow_ipc
from fundmill.sources.arrow_ipc import (
    HISTORY_BATCH_ROWS,
    latest_date,
    read_arrow,
    write_arrow,
)
from fundmill.sources.ranges import (
    Between,
    OneOf,
    compute_range_stats,
    matches,
    may_match,
)
from fundmill.tasks import rebatched
from tests.comparison import assert_same_rows
from tests.tables import to_arrow_bytes, create_landed_df

FUNDS = range(510_000, 510_400)
DAYS = [
    day
    for day in (date(2024, 1, 1) + timedelta(offset) for offset in range(366))
    if day.weekday() < 5
]
KEYS = [(code, day) for code in FUNDS for day in DAYS]

small_keys = st.none() | st.integers(0, 9)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> str:
    bars = create_landed_df(
        spark,
        "primary_bars",
        [{"code": code, "dt": day, "close": 15_000} for code, day in KEYS],
    )
    return extracts.store_primary_history(
        bars, Outputs(spark, str(tmp_path_factory.mktemp("history")))
    )


@given(
    st.lists(small_keys),
    small_keys,
    small_keys,
    st.lists(st.integers(-2, 2**40) | st.integers(0, 9)),
)
def test_predicates_match_python_comparisons_and_never_prune_matching_batches(
    codes, low, high, keys
):
    batch = pa.record_batch({"code": pa.array(codes, pa.uint32())})
    code_range = range(low or 0, 10 if high is None else high + 1)
    for predicate, allowed_codes in (
        (Between("code", low, high), code_range),
        (OneOf("code", keys), keys),
    ):
        expected = [code in allowed_codes for code in codes]
        assert matches(batch, [predicate]).to_pylist() == expected
        assert may_match(compute_range_stats(batch), [predicate]) or not any(expected)


@given(st.lists(st.lists(st.integers(0, 9))), st.integers(1, 5))
def test_rebatching_preserves_all_records(code_batches, batch_size):
    batches = (
        pa.record_batch({"code": pa.array(codes, pa.int64())}) for codes in code_batches
    )
    codes = sum(code_batches, [])
    expected = [
        codes[start : start + batch_size] for start in range(0, len(codes), batch_size)
    ]
    assert [
        batch["code"].to_pylist() for batch in rebatched(batches, batch_size)
    ] == expected


@pytest.mark.parametrize(
    "since, until, funds, most_decoded",
    [
        (DAYS[100], DAYS[100], None, 23 * len(FUNDS)),
        (None, None, [FUNDS[7]], 12 * HISTORY_BATCH_ROWS),
        (date(2024, 10, 1), None, [FUNDS[0], FUNDS[-1], 7], 6 * HISTORY_BATCH_ROWS),
        (None, date(2023, 12, 31), None, 0),
        (None, None, [], 0),
        (None, None, None, len(KEYS)),
    ],
)
def test_extract_returns_matching_rows_with_bounded_read_amplification(
    history, outputs, since, until, funds, most_decoded
):
    in_range = (
        key for key in KEYS if (since or date.min) <= key[1] <= (until or date.max)
    )
    expected = [key for key in in_range if funds is None or key[0] in funds]
    actual = extracts.extract_bars(
        history, outputs, "asked", since, until, funds
    ).select("code", "dt")
    assert sorted(map(tuple, actual.collect())) == expected
    report = outputs.report("extracts/asked").read().first()
    assert (report.request, report.stored, report.returned) == (
        "asked",
        len(KEYS),
        len(expected),
    )
    assert len(expected) <= report.decoded <= most_decoded


def test_reconcile_day_decodes_only_one_month_of_history(
    spark, history, outputs, tmp_path, monkeypatch
):
    decoded_rows = spark.sparkContext.accumulator(0)

    def read_arrow_spy(spark, path, *args):
        return read_arrow(
            spark, path, *args, decoded=decoded_rows if path == history else None
        )

    monkeypatch.setattr(bar_files, "read_arrow", read_arrow_spy)
    (tmp_path / "day.tsv").write_text("header\n510007.OF\tname\t1.5\t2\t1.4")
    reconciled = bar_files.reconcile_day(str(tmp_path / "day.tsv"), history, outputs)
    assert_same_rows(reconciled.select("code", "dt"), [(510_007, DAYS[-1])])
    assert decoded_rows.value == sum(day.month == 12 for _, day in KEYS)


def test_predicates_prune_non_matching_files_and_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SORTED_ROWS", 10)
    path = write_arrow(
        spark.range(400).toDF("code"), str(tmp_path), "bars", ["code"], batch_rows=10
    )
    first_file, *other_files = sorted(tmp_path.glob("bars/*/*.arrow"))
    # Corrupt all data except the first compressed frame of the first file.
    head, magic, tail = first_file.read_bytes().partition(b"\x28\xb5\x2f\xfd")
    first_file.write_bytes(head + magic + tail.replace(magic, bytes(4)))
    for file in other_files:
        file.write_bytes(b"unreadable")
    assert_same_rows(
        read_arrow(spark, path, where=[OneOf("code", [3, 9, 400])]), [(3,), (9,)]
    )
    with pytest.raises(Exception, match="ZSTD"):
        read_arrow(spark, path, where=[Between("code", 9, 10)]).collect()


def test_files_without_range_stats_are_still_filtered(spark, tmp_path):
    days = [DAYS[0], None, DAYS[1], DAYS[2], DAYS[1]]
    table = pa.table(
        {
            "index_code": pa.array("ABCDE", pa.string_view()),
            "dt": days,
            "close": [1.0] * 5,
        }
    )
    (tmp_path / "quotes.ipc").write_bytes(to_arrow_bytes(table, "zstd", batch_rows=2))
    predicates = [Between("dt", high=DAYS[1]), OneOf("index_code", "BCDE")]
    assert_same_rows(
        read_arrow(spark, str(tmp_path), "index_code string", predicates),
        [("C",), ("E",)],
    )
    assert (
        latest_date(spark, str(tmp_path)),
        arrow_ipc.count_records(spark, str(tmp_path)),
    ) == (DAYS[2], 5)


def test_stored_range_stats_match_batch_min_and_max(history):
    (manifest,) = Path(history.removeprefix("file:")).glob("*/_manifest.json")
    for entry in json.loads(manifest.read_text())["files"]:
        batches = (
            pa.ipc.open_file(manifest.with_name(entry["name"])).read_all().to_batches()
        )
        stored_stats = json.loads(
            manifest.with_name(f"_{entry['name']}.ranges.json").read_text()
        )
        for batch, batch_stats in zip(batches, stored_stats, strict=True):
            codes = batch["code"].to_pylist()
            days = batch["dt"].cast(pa.string()).to_pylist()
            assert batch_stats["ranges"] == {
                "code": [min(codes), max(codes)],
                "dt": [min(days), max(days)],
            }
            assert min(days)[:7] == max(days)[:7] and batch["code"].type == pa.uint32()


def test_out_of_range_bar_is_quarantined_without_fallback_to_earlier_version(
    spark, outputs
):
    rows = [
        {"code": code, "dt": DAYS[0], "close": close}
        for code, close in [(1, 5), (1, 2**32), (2, -1), (2, 7)]
    ]
    path = extracts.store_primary_history(
        create_landed_df(spark, "primary_bars", rows), outputs
    )
    assert_same_rows(read_arrow(spark, path).select("code", "close"), [(2, 7)])
    assert_same_rows(
        outputs.quarantine("primary_history").read().select("code", "reason"),
        [(1, "bad_close")],
    )


def test_extract_command(history, outputs):
    options = [
        "--history",
        history,
        "--since",
        str(DAYS[-1]),
        "--funds",
        "510001",
        "510002",
        "--output",
        outputs.root,
    ]
    assert cli.main(["extract", *options]) == 0
    assert_same_rows(
        outputs.table("extracts/extract").read().select("code"),
        [(510_001,), (510_002,)],
    )
