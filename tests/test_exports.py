"""Tests for the text readers, using files not produced by this package's writers. All data is synthetic."""

from datetime import date

import pytest

from fundmill.jobs.bar_files import load_history_lines, load_supplement_lines
from fundmill.operators.screening import split_flagged
from fundmill.queries.quality import export_file_audit
from fundmill.queries.steps.conversions import fixed_point_amount, fixed_point_price
from fundmill.sources import csv_lines, exports, supplement
from fundmill.sources.files import list_data_files
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.tables import write_tables

DAY = date(2025, 2, 7)


def write(path, *lines, encoding="gbk"):
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode(encoding))
    return str(path)


def test_history_columns_are_read_by_position_regardless_of_header(spark, tmp_path):
    write(
        tmp_path / "a.csv",
        "随便,什么",
        '510050.SH,"示例,""甲""錦",2025-02-07,2.650,2.655,2.690,2.640,2.675,1000,2675.5,1.25,2.6741,',
        "",
        "510050.SH,示例,2025-02-10,2.675,,,,--,,,,2.6750,",
        "510051.SH,示例,2025-02-07,2.6",
    )
    lines = exports.read_history_export(spark, str(tmp_path))
    assert_same_rows(
        lines.where("reason IS NULL").select(
            "file", "code", "dt", "preclose", "close", "netvalue"
        ),
        [
            ("a.csv", "510050.SH", DAY, 2.65, 2.675, 2.6741),
            ("a.csv", "510051.SH", DAY, 2.6, None, None),
        ],
    )
    rejected = lines.where("reason IS NOT NULL").first()
    assert rejected.reason == "unreadable_close" and ",--," in rejected.line


def test_history_skips_only_first_and_empty_lines(outputs, tmp_path):
    bars = ["510050.SH,示例,2025-02-07,1", '510051.SH,"示\r例",2025-02-07,2']
    lines = load_history_lines(
        write(tmp_path / "示例 (1)#%20.csv", "", *bars, "  ", "", "510052.SH,,--"),
        outputs,
    )
    expected = [("510050.SH", DAY, 1.0), ("510051.SH", DAY, 2.0), ("  ", None, None)]
    assert_same_rows(lines.select("code", "dt", "preclose"), expected)
    rejected = outputs.quarantine("history_lines").read()
    assert_same_rows(
        rejected.select("file", "line"), [("示例 (1)#%20.csv", "510052.SH,,--")]
    )


def test_supplement_load_preserves_string_codes_and_quarantines_invalid_lines(
    outputs, tmp_path
):
    header = ",".join(exports.SUPPLEMENT_HEADERS.values())
    body = [
        "010050.SZ,2025-02-07,1",
        ",,,,",
        "来源",
        "510050.SH,,1",
        "510050.SH,2025-02-07,--",
    ]
    lines = load_supplement_lines(write(tmp_path / "a.csv", header, *body), outputs)
    assert_same_rows(
        lines.select(*exports.SUPPLEMENT_HEADERS), [("010050.SZ", DAY, 1.0, None, None)]
    )
    reasons = [
        row.reason
        for row in outputs.quarantine("supplement_lines")
        .read()
        .orderBy("line_order")
        .collect()
    ]
    assert reasons == ["bad_code", "bad_code", "no_date", "unreadable_close"]


def test_fixed_point_conversion_validates_numeric_values_but_not_codes(spark, tmp_path):
    lines = [
        {"code": "来源", "close": 1.5, "amount": 2.0},
        {"code": "510050.SH", "close": -1.0},
        {"amount": 1e15},
    ]
    folder = write_tables(tmp_path, vendor_bars=lines)
    assert_same_rows(
        fixed_point_price(spark, folder).select("row_id", "close"),
        [(1, 15_000), (3, None)],
    )
    assert_same_rows(fixed_point_amount(spark, folder), [(1, 20_000), (2, 0)])


def test_each_supplement_file_is_parsed_with_its_own_header(spark, tmp_path):
    write(
        tmp_path / "a",
        "代码,简称,日期,收盘价(元),换手率(%),单位净值(元),",
        '1,"示,例",2025-02-07,1,2,3,',
    )
    write(
        tmp_path / "b",
        '单位净值(元),"日期",换手率(%),收盘价(元),代码',
        '6,2025-02-07,5,"4",2',
    )
    write(
        tmp_path / "short", "代码,日期,收盘价(元)", "3,2025-02-07,7", "3,2025-02-10,7"
    )
    write(tmp_path / "empty")
    lines, skipped = split_flagged(
        supplement.read_supplement_export(spark, str(tmp_path))
    )
    assert_same_rows(
        lines.select(*exports.SUPPLEMENT_HEADERS),
        [("1", DAY, 1.0, 2.0, 3.0), ("2", DAY, 4.0, 5.0, 6.0)],
    )
    assert_same_rows(
        skipped.select("file", "reason"),
        [("short", "missing_column"), ("empty", "empty")],
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 100])
def test_every_line_of_a_split_file_is_read_exactly_once(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(csv_lines, "PIECE_BYTES", 30)
    codes = ["7" * length for length in range(1, 25)]
    text = "\n".join([",".join(exports.SUPPLEMENT_HEADERS.values()), *codes])
    (tmp_path / "large.csv").write_bytes(text.encode("gbk"))
    lines = supplement.read_supplement_files(
        spark, list_data_files(spark, str(tmp_path)), split_bytes
    )
    assert [line.code for line in lines.orderBy("line_order").collect()] == codes


def test_audit_aggregates_chunks_of_large_files(spark, hostile_folder, monkeypatch):
    monkeypatch.setattr(csv_lines, "PIECE_BYTES", 500)
    assert_same_rows(
        export_file_audit(spark, hostile_folder),
        brute_force.export_file_audit(hostile_folder),
    )


def test_day_export_keeps_turnover_as_text_and_tolerates_a_footer(spark, tmp_path):
    path = write(
        tmp_path / "day.tsv",
        "a\tb\tc\td\te",
        "510050.OF\t示例\t2.675\t1,234.56\t",
        "来源",
        encoding="utf-8",
    )
    assert_same_rows(
        exports.read_day_export(spark, path).select(*exports.DAY_HEADERS, "reason"),
        [
            ("510050.OF", "示例", 2.675, "1,234.56", None, None),
            ("来源", None, None, None, None, None),
        ],
    )


def test_fund_export_is_read_by_header_and_flags_unparseable_values(spark, tmp_path):
    path = write(
        tmp_path / "funds.tsv",
        "\t".join([*reversed(exports.FUND_HEADERS.values()), "其他"]),
        "\t2025-02-07\t0.1\t0.5\t商品型基金\th1.csi\t 示例 \t510050.OF\tx",
        "待定\t2025-02-07\t0.1\t0.5\t商品型基金\t\t示例\t510051.OF\tx",
        encoding="utf-8-sig",
    )
    assert_same_rows(
        exports.read_fund_export(spark, path).select(
            "code", "name", "tracking", "mer", "listdate", "reason"
        ),
        [
            ("510050.OF", " 示例 ", "h1.csi", 0.5, DAY, None),
            ("510051.OF", "示例", None, 0.5, DAY, "unreadable_maturitydate"),
        ],
    )
