"""Tests for the TSV readers using hand-written files. All data is synthetic, including the malformed records."""

import io
from datetime import date
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmill.jobs.bar_files import reconcile_day
from fundmill.jobs.funds import build_master_from_export, load_fund_exports
from fundmill.sources import splits, tsv
from fundmill.sources.arrow_ipc import write_arrow
from fundmill.sources.exports import FUND_HEADERS, ROW_ID_HEADER, read_day_export
from fundmill.sources.tsv_records import RecordFile
from tests.comparison import assert_same_rows, collect_rows
from tests.plans import physical_plan
from tests.tables import create_landed_df

DAY = date(2025, 2, 7)
DAY_HEADER = "code\tname\tclose\tturnover\tnetvalue"


def write(path, *lines, ending="\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(ending.join(lines).encode())
    return str(path)


def quote(field: str) -> str:
    return (
        '"' + field.replace('"', '""') + '"' if set(field) & set('"\t\r\n') else field
    )


def parse_records(
    text: str, split_offsets: tuple[int, ...] = (), chunk_bytes: int = 1_000, **options
) -> list[tuple[int, str]]:
    content = text.encode()
    byte_ranges = pairwise(
        sorted(
            [0, *(min(offset, len(content)) for offset in split_offsets), len(content)]
        )
    )
    chunks_by_split = (
        RecordFile(io.BytesIO(content), **options).records(*bounds, chunk_bytes)
        for bounds in byte_ranges
    )
    return [
        record for chunks in chunks_by_split for chunk in chunks for record in chunk
    ]


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.sampled_from(['"', '"', "\t", "\n", "\n", "\r\n", "é", '"\t"', '"\n"']),
        max_size=40,
    ).map("".join),
    st.lists(st.integers(0, 80), max_size=6),
    st.integers(1, 40),
    st.integers(1, 40),
)
def test_parsing_is_independent_of_split_boundaries(
    body, split_offsets, chunk_bytes, max_record_bytes
):
    unsplit_records = parse_records(f"a\tb\n{body}", max_record_bytes=max_record_bytes)
    assert (
        parse_records(
            f"a\tb\n{body}",
            split_offsets,
            chunk_bytes,
            max_record_bytes=max_record_bytes,
        )
        == unsplit_records
    )
    lines = "\n".join(record for _, record in unsplit_records).splitlines()
    assert list(filter(None, lines)) == list(filter(None, body.splitlines()))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.none() | st.text('a"\t\n\r ', max_size=6).map("{}.".format)),
    st.lists(st.integers(0, 200)),
)
def test_unclosed_quote_does_not_affect_other_records(names, split_offsets):
    lines = [f"{i}\t{quote(name) if name else '"X'}\t1" for i, name in enumerate(names)]
    assert [
        record
        for _, record in parse_records("\n".join(["a\tb\tc", *lines]), split_offsets)
    ] == lines


def test_quoted_record_over_max_record_bytes_is_split_into_lines():
    text = 'a\tb\n1\t"one\ntwo\nthree"\n'
    assert [len(parse_records(text, max_record_bytes=limit)) for limit in (18, 17)] == [
        1,
        3,
    ]


@pytest.mark.parametrize("split_bytes, ending", [(None, "\n"), (3, "\r\n"), (17, "\n")])
def test_every_record_is_parsed_or_has_rejection_reason(
    spark, tmp_path, split_bytes, ending
):
    records = {
        '1\t"Alpha fund\t1.5\t\t': ('"Alpha fund', 1.5, "bad_quote"),
        '2\t"two\r\n\nlines, ""quoted""\tand a tab"\t2.5\t\t': (
            'two\r\n\nlines, "quoted"\tand a tab',
            2.5,
            None,
        ),
        '3\t5" disks \t3.5\t\t\t\t': ('5" disks ', 3.5, None),
        '4\t"Beta" fund\t4.5\t\t': ('"Beta" fund', 4.5, "bad_quote"),
        "5\tGamma\tfund\t5.5\t1\t1": ("Gamma", None, "extra_cells"),
        '6\t""\t--\t\t': ("", None, "unreadable_close"),
        "来源": (None, None, None),
        '8\t"cut off': ('"cut off', None, "bad_quote"),
    }
    path = write(tmp_path / "day.tsv", DAY_HEADER, "", *records, ending=ending)
    df = (
        read_day_export(spark, path, split_bytes)
        .orderBy("line_order")
        .select("name", "close", "reason", "line")
    )
    assert collect_rows(df) == [
        (*values, line if values[-1] else None) for line, values in records.items()
    ]


def test_large_file_is_split_across_tasks_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "MIN_TASK_BYTES", 1)
    names = [f"fund\n{i}\t" if i % 3 else None for i in range(20_000)]
    lines = (
        f"{i}\t{quote(name) if name else '"X'}\t1\t\t" for i, name in enumerate(names)
    )
    df = read_day_export(spark, write(tmp_path / "day.tsv", DAY_HEADER, *lines))
    result_df = df.selectExpr(
        "line_order",
        "IF(reason IS NULL, name, NULL) AS name",
        "spark_partition_id() AS task",
    )
    assert "Exchange" not in physical_plan(result_df)
    _, actual_names, partition_ids = zip(*sorted(collect_rows(result_df)))
    assert list(actual_names) == names and len(set(partition_ids)) >= 4


def test_reads_quoted_multiline_headers_and_replaces_invalid_utf8(spark, tmp_path):
    (tmp_path / "list.tsv").write_bytes(
        '﻿"fee\n[%]"\t"code"\n0.5\tA'.encode() + b"\xff"
    )
    df = tsv.read_by_header(
        spark,
        str(tmp_path),
        {"code": "code", "fee": "fee\n[%]", "name": "name"},
        ["name"],
    )
    assert_same_rows(
        df.select("code", "fee", "name", "reason"), [("A�", "0.5", None, None)]
    )


def write_fund_list(path, columns: list[str], *records: dict) -> None:
    headers = FUND_HEADERS | {"row_id": ROW_ID_HEADER}
    defaults = {"type": "商品型基金", "mer": 0.5, "listdate": DAY}
    lines = (
        "\t".join(str((defaults | record).get(name, "")) for name in columns)
        for record in records
    )
    write(path, "\t".join(map(headers.get, columns)), *lines)


@pytest.fixture
def fund_lists(tmp_path) -> str:
    folder = tmp_path / "lists"
    columns = ["row_id", *FUND_HEADERS]
    write_fund_list(
        folder / "a",
        columns,
        {"row_id": 1, "name": '"X'},
        {"row_id": 2, "code": "000002", "name": '"\t"'},
    )
    write_fund_list(
        folder / "b",
        columns[::-1],
        {"row_id": 3, "code": "000003"},
        {"row_id": 4, "mer": "--"},
    )
    write_fund_list(folder / "c", columns[1:], {"code": "000005", "name": " padded "})
    write_fund_list(
        folder / "short",
        columns[:-1],
        {"row_id": 6, "code": "000006"},
        {"row_id": 7, "name": '"X'},
    )
    write_fund_list(folder / "without records", columns)
    write(folder / "without bytes")
    return str(folder)


def test_loads_fund_lists_with_different_schemas(fund_lists, outputs):
    loaded_rows = [
        (2, "000002", "\t", 0.5, DAY),
        (3, "000003", None, 0.5, DAY),
        (None, "000005", " padded ", 0.5, DAY),
    ]
    rejected_statuses = {
        1: "damaged",
        4: "damaged",
        6: "missing_column",
        7: "missing_column",
    }
    columns = ("row_id", "code", "name", "mer", "listdate")
    assert_same_rows(
        load_fund_exports(fund_lists, outputs).select("status", *columns),
        [("loaded", *row) for row in loaded_rows]
        + [
            (status, row_id, *[None] * 4)
            for row_id, status in rejected_statuses.items()
        ],
    )
    assert_same_rows(
        outputs.table("exported_funds").read().select(*columns), loaded_rows
    )
    assert_same_rows(
        outputs.quarantine("exported_funds").read().select("file", "row_id", "reason"),
        [
            ("a", 1, "bad_quote"),
            ("b", 4, "unreadable_mer"),
            ("without bytes", None, "no_header"),
        ]
        + [("short", row_id, "missing_column") for row_id in (None, 6, 7)],
    )


def test_fund_master_includes_valid_records_from_all_lists(fund_lists, outputs):
    assert_same_rows(
        build_master_from_export(fund_lists, DAY, outputs).select("code"),
        [(2,), (3,), (5,)],
    )
    assert outputs.quarantine("fund_master").read().count() == 6


def test_reconcile_day_quarantines_unclosed_quote_and_continues(
    spark, tmp_path, outputs
):
    lines = [
        '510050.OF\t"Alpha fund',
        "510051.OF\tBeta\t1.5\t2\t1.4",
        '510052.OF\t"Gam\nma"\t1.5\t3\t1.4',
    ]
    bars = [
        {"code": code, "dt": DAY, "close": 15_000} for code in (510050, 510051, 510052)
    ]
    primary_path = write_arrow(
        create_landed_df(spark, "primary_bars", bars), str(tmp_path), "primary"
    )
    reconciled_df = reconcile_day(
        write(tmp_path / "day.tsv", DAY_HEADER, *lines), primary_path, outputs
    )
    assert_same_rows(
        reconciled_df.select("code", "turnover"), [(510051, 2.0), (510052, 3.0)]
    )
    rejected_df = outputs.quarantine(f"reconciled_day-{DAY}").read()
    assert_same_rows(rejected_df.select("line", "reason"), [(lines[0], "bad_quote")])
