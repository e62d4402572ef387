"""Row-by-row reference implementations of queries that SQL cannot express. Each takes a folder of landed tables."""

import csv
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq

from fundmill.queries import sql
from fundmill.queries.bars import DAILY_BARS_BACKFILL_SQL, HISTORY_BARS_SQL
from fundmill.queries.defaults import AS_OF
from fundmill.queries.funds import FUND_CODE_LIST_SQL
from fundmill.schemas import PRIMARY_COLUMNS, PRIMARY_VALUES
from fundmill.sources.exports import SUPPLEMENT_HEADERS
from tests.comparison import arrow_rows, run_sql


def _read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _parse_fund_number(code: str | None) -> int | None:
    return int(code[:6]) if re.match("[0-9]{6}", code or "") else None


def _parse_date(cell: str | None) -> date | None:
    if cell and not re.fullmatch(r"\d{4}-\d\d-\d\d", cell):
        raise ValueError(cell)
    return date.fromisoformat(cell) if cell else None


def _number(cell: str | None) -> float | None:
    if cell and set(cell) - set("0123456789+-.eE"):
        raise ValueError(cell)
    return float(cell) if cell else None


def _to_fixed_point(value: float | None) -> int | None:
    if value is None:
        return None
    if math.isinf(value):
        raise ValueError(value)
    rounded = int(
        math.copysign(math.floor(Fraction(abs(value * 10_000)) + Fraction(1, 2)), value)
    )
    if not 0 <= rounded < 2**32:
        raise ValueError(value)
    return rounded


def _csv_files(
    folder: str, kind: str
) -> Iterator[tuple[dict, list[str], list[dict[int, str]]]]:
    """Yield each file of `kind` with its header and its non-empty data rows, whose cells are keyed by column index."""
    for file in _read_table(folder, "export_files"):
        if file["folder"] == kind:
            lines = file["content"].decode("gbk", "replace").split("\n")
            header, *data_rows = (
                next(csv.reader([line.removesuffix("\r")])) for line in lines
            )
            yield file, header, [dict(enumerate(cells)) for cells in data_rows if cells]


def _parse_supplement(
    header: list[str], lines: list[dict[int, str]]
) -> Iterator[tuple]:
    for cells in lines:
        try:
            code, day, *numbers = (
                cells.get(header.index(name)) for name in SUPPLEMENT_HEADERS.values()
            )
            yield None if _parse_fund_number(code) is None else code, _parse_date(
                day
            ), *map(_number, numbers)
        except ValueError:
            continue


def scan_csv_positional(folder: str) -> Iterator[tuple]:
    for file, _, lines in _csv_files(folder, "full"):
        for cells in lines:
            code = None if _parse_fund_number(cells[0]) is None else cells[0]
            try:
                yield file["file_id"], code, _parse_date(cells.get(2)), *(
                    _number(cells.get(i)) for i in range(3, 12)
                )
            except ValueError:
                continue


def _supplement_lines(folder: str) -> Iterator[tuple]:
    for file, header, lines in _csv_files(folder, "supplement"):
        yield from (
            (file["file_id"], *line) for line in _parse_supplement(header, lines)
        )


def scan_csv_by_header(folder: str) -> Iterator[tuple]:
    return (line for line in _supplement_lines(folder) if None not in line[:3])


def stream_export_files(folder: str) -> Iterator[tuple]:
    for file_id, code, day, close, turnover, netvalue in _supplement_lines(folder):
        try:
            if code is not None:
                yield file_id, _parse_fund_number(code), day, _to_fixed_point(
                    close
                ), turnover, _to_fixed_point(netvalue)
        except ValueError:
            continue


def reconcile_history(folder: str) -> Iterator[tuple]:
    supplements_by_key = defaultdict(list)
    for _, *key, turnover, netvalue in stream_export_files(folder):
        if None not in key:
            supplements_by_key[tuple(key)].append((turnover, netvalue))
    for bar in _read_table(folder, "primary_bars"):
        for turnover, netvalue in supplements_by_key[
            bar["code"], bar["dt"], bar["close"]
        ]:
            yield *(bar[name] for name in PRIMARY_COLUMNS), (
                0.0 if bar["volume"] == 0 else turnover
            ), netvalue


def export_file_audit(folder: str) -> Iterator[tuple]:
    for file, header, lines in _csv_files(folder, "supplement"):
        has_required_columns = set(SUPPLEMENT_HEADERS.values()) <= set(header)
        status = (
            "ok"
            if has_required_columns
            else "missing_column" if file["content"] else "empty"
        )
        valid_keys = [
            line[:2]
            for line in _parse_supplement(header, lines)
            if None not in line[:2]
        ]
        funds = {_parse_fund_number(code) for code, _ in valid_keys}
        days = [day for _, day in valid_keys]
        date_range = min(days, default=None), max(days, default=None)
        yield file["file_id"], status, len(lines), len(valid_keys), len(
            funds
        ), *date_range


def scan_arrow_ipc(folder: str) -> Iterator[tuple]:
    for file in _read_table(folder, "arrow_files"):
        try:
            records = (
                pa.ipc.open_file(file["content"])
                .read_all()
                .select(PRIMARY_COLUMNS)
                .to_pylist()
            )
        except (pa.ArrowException, OSError, KeyError):
            continue
        for position, record in enumerate(records, start=1):
            if max(record["volume"] or 0, record["amount"] or 0) < 2**63:
                yield file["file_id"], position, *record.values()


def consolidate_bar_history(folder: str) -> Iterator[tuple]:
    archived = [
        (*record[2:], "archive")
        for record in sorted(scan_arrow_ipc(folder), key=lambda record: record[:2])
    ]
    primary_bars = sorted(
        _read_table(folder, "primary_bars"), key=lambda bar: bar["row_id"]
    )
    current = [
        (*(bar[name] for name in PRIMARY_COLUMNS), "current") for bar in primary_bars
    ]
    yield from {
        bar[:2]: bar for bar in archived + current if None not in bar[:2]
    }.values()


def archive_conflicts(folder: str) -> Iterator[tuple]:
    current_by_key = {
        bar[:2]: bar[2:]
        for bar in consolidate_bar_history(folder)
        if bar[-1] == "current"
    }
    for record in scan_arrow_ipc(folder):
        for field, *values in zip(
            PRIMARY_VALUES, record[4:], current_by_key.get(record[2:4], ())
        ):
            if values[0] != values[1]:
                yield *record[:4], field, *(
                    None if value is None else float(value) for value in values
                )


def distinct_index_selection(folder: str) -> Iterator[tuple]:
    correlated_pairs = set(
        arrow_rows(
            run_sql(
                f"SELECT a, b FROM {sql.bidirectional_edges(sql.CORRELATED_PAIRS)}",
                folder,
            )
        )
    )
    close_counts = run_sql(
        f"SELECT index_code, count(*) FROM {sql.CLOSES} GROUP BY 1 ORDER BY 2 DESC, 1",
        folder,
    )
    selected_codes = []
    for code, close_count in arrow_rows(close_counts):
        representative = next(
            (other for other in selected_codes if (code, other) in correlated_pairs),
            code,
        )
        if representative == code:
            selected_codes.append(code)
        yield code, close_count, representative == code, representative


def history_build_run(folder: str) -> Iterator[tuple]:
    listed_codes = {
        _parse_fund_number(code)
        for _, code in arrow_rows(run_sql(FUND_CODE_LIST_SQL, folder))
    }
    primary_by_key = {}
    for (
        code,
        day,
        *prices,
        close,
        volume,
        amount,
        trades,
        adjfactor,
        _,
    ) in consolidate_bar_history(folder):
        uint32_values = [value or 0 for value in (*prices, close, trades)]
        if (
            code in listed_codes
            and day <= AS_OF
            and min(*uint32_values, volume or 0, amount or 0) >= 0
            and max(uint32_values) < 2**32
        ):
            primary_by_key[code, day, close] = (
                *prices,
                volume,
                amount,
                trades,
                adjfactor,
            )
    for bar in arrow_rows(run_sql(HISTORY_BARS_SQL, folder)):
        if primary_values := primary_by_key.get((*bar[:2], bar[6])):
            yield bar + primary_values


def splice_bar_history(folder: str) -> Iterator[tuple]:
    def safe_percentage(volume: int | None, divisor: float | None) -> float | None:
        return (
            volume * 100.0 / divisor
            if (volume or 0) > 0 and 0 < (divisor or 0) < math.inf
            else None
        )

    supplements_by_key = {
        line[1:4]: line[4:]
        for line in sorted(stream_export_files(folder), key=lambda line: line[0])
    }
    bars = {}
    for bar in arrow_rows(
        run_sql(f"SELECT {', '.join(PRIMARY_COLUMNS)} FROM {sql.PRIMARY_BARS}", folder)
    ):
        if supplement := supplements_by_key.get((*bar[:2], bar[6])):
            volume, (turnover, netvalue) = bar[7], supplement
            units = safe_percentage(volume, turnover)
            bars[bar[:2]] = (
                *bar,
                0.0 if volume == 0 else turnover,
                netvalue,
                units,
                "history",
            )
    for *bar, netvalue, units in arrow_rows(run_sql(DAILY_BARS_BACKFILL_SQL, folder)):
        bars[bar[0], bar[1]] = (
            *bar,
            safe_percentage(bar[7], units) if bar[7] else 0.0,
            netvalue,
            units,
            "daily",
        )
    yield from bars.values()
