"""Generate small landed tables of adversarial data that still conforms to their schemas.

All data is synthetic, including the malformed text and the corrupt files.
"""

import math
import random
from datetime import UTC, date, datetime, time, timedelta

import pyarrow as pa

from fundmill.functions.funds import CATEGORIES, MONEY_MARKET_LABEL
from fundmill.schemas import HISTORY_NUMBERS, PRICES, SNAPSHOT_NUMBERS
from fundmill.sources.exports import HISTORY_HEADERS, SUPPLEMENT_HEADERS
from tests.tables import ARCHIVE_SCHEMA, TABLE_NAMES, to_arrow_bytes

TARGET_DATE = date(2025, 2, 21)
CALENDAR_DAYS = [date(2024, 11, 25) + timedelta(days) for days in range(92)]
TRADING_DATES = [
    day for day in CALENDAR_DAYS if day.weekday() < 5 and day != date(2025, 1, 1)
]
FUNDS = [
    7,
    300,
    10_050,
    159_901,
    159_915,
    510_050,
    510_300,
    510_500,
    511_880,
    513_100,
    518_880,
    999_999,
]
INDICES = [
    *(f"K{i}.IDX" for i in range(10)),
    "k0.idx",
    "指数.IDX",
    "😀.IDX",
    "Ａ.IDX",
    "",
]

EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    -0.00004,
    -0.00005,
    0.03125,
    0.4,
    2.7,
]
EDGE_CASE_DOUBLES += [429_496.7295, 429_496.7296, 2.0**32, 9.3e14, 1e19]
EDGE_CASE_INTEGERS = [None, 0, -5, 1, 2**32, 2**63 - 1]
EDGE_CASE_DATES = [
    None,
    date(1899, 12, 30),
    date(2025, 1, 4),
    date(2025, 2, 16),
    date(2024, 1, 1),
]
EDGE_CASE_CODES = [
    None,
    "",
    " 510050.SH",
    "51005.SH",
    "５１００５０.SH",
    "H30184.CSI",
    "510050",
    '510050\n,"x',
    "#510050",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " padded　 ",
    'a,"b"',
    "tab\there",
    "two\nlines",
    "back\\slash\\",
    "😀",
    "a\r\nb",
    '"',
]
EDGE_CASE_LABELS = [None, "", MONEY_MARKET_LABEL, "被动指数型基金 ", "多元配置型基金"]
EDGE_CASE_CELLS = [
    "",
    "--",
    "暂无",
    "NaN",
    "Infinity",
    " 1.5",
    "1d",
    '"2.5"',
    '""',
    '"1,5"',
    "-1",
    "1e3",
    ".5",
    "9" * 400,
]
EDGE_CASE_CELLS += [
    "2025-02-30",
    "2025-2-3",
    "2025-02-03 ",
    "429496.7296",
    '"510050.SH"',
    "510050",
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        factor_returns = [
            [self.random.gauss(0, 0.01) for _ in TRADING_DATES] for _ in range(3)
        ]
        self.levels = {}
        for i, index_code in enumerate(INDICES):
            # Among the first eight indices only neighbours are highly correlated; the rest are near-duplicates.
            weights = (math.cos(i * 0.3), math.sin(i * 0.3), 0) if i < 8 else (0, 0, 1)
            level, self.levels[index_code] = 1.0, {}
            for day, *daily_returns in zip(TRADING_DATES, *factor_returns):
                level *= (
                    1
                    + sum(w * r for w, r in zip(weights, daily_returns))
                    + self.random.gauss(0, 0.0008)
                )
                self.levels[index_code][day] = level

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.04
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def deliveries(self, keys: list) -> list:
        """Return `keys` with some randomly dropped or duplicated."""
        return [key for key in keys for _ in range(self.mostly(1, [0, 2, 3], 0.2))]

    def landed(self, day: date) -> dict:
        delay = timedelta(
            days=self.mostly(0, [3, 45, 60, 61], 0.1),
            minutes=self.mostly(0, [29, 59, 60], 0.5),
        )
        return {"landed_at": datetime.combine(day, time(9), UTC) + delay}

    def price(self, fund: int, day: date) -> float:
        return round(2 * self.levels[INDICES[FUNDS.index(fund) % 4]][day], 4)

    def quote(self, fund: int, day: date) -> dict[str, float]:
        price = self.price(fund, day)
        volume = 0.0 if (fund + day.day) % 7 < 2 else 100.0 * day.day
        return dict.fromkeys((*PRICES, "netvalue"), price) | {
            "preclose": self.price(fund, TRADING_DATES[TRADING_DATES.index(day) - 1]),
            "volume": volume,
            "amount": volume * price,
            "turnover": 1.25,
            "trades_count": 9.0,
            "adjfactor": 1.0,
            "float_unit": 1e6 + 1e3 * (day.day % 5),
        }

    def fund_days(self) -> list[tuple[int, date]]:
        return self.deliveries([(fund, day) for fund in FUNDS for day in TRADING_DATES])

    def vendor_bars(self) -> list[dict]:
        return [
            {
                name: self.mostly(value, EDGE_CASE_DOUBLES)
                for name, value in self.quote(fund, day).items()
            }
            | {
                "code": self.mostly(f"{fund:06d}.SH", EDGE_CASE_CODES),
                "dt": self.mostly(day, EDGE_CASE_DATES),
            }
            | {"name": self.mostly("示例", EDGE_CASE_NAMES, 0.2), **self.landed(day)}
            for fund, day in self.fund_days()
        ]

    def fixed_bar(self, fund: int, day: date, edge_cases: list) -> dict:
        quote = self.quote(fund, day)
        bar = {name: round(quote[name] * 10_000) for name in (*PRICES, "amount")}
        bar |= {"code": fund, "volume": int(quote["volume"]), "trades_count": 9}
        return {
            name: self.mostly(value, edge_cases, 0.015) for name, value in bar.items()
        } | {
            "dt": self.mostly(day, EDGE_CASE_DATES),
            "adjfactor": self.mostly(1.0, [*EDGE_CASE_DOUBLES[:7], 1.001]),
        }

    def primary_bars(self) -> list[dict]:
        return [
            self.fixed_bar(fund, day, EDGE_CASE_INTEGERS) | self.landed(day)
            for fund, day in self.fund_days()
        ]

    def arrow_files(self) -> list[dict]:
        contents = [
            b"",
            b"ARROW1 and nothing more",
            to_arrow_bytes(ARCHIVE_SCHEMA.empty_table()),
        ]
        for fund in self.deliveries(FUNDS):
            bars = [
                self.fixed_bar(fund, day, [None, 0, 2**32 - 1])
                for day in self.deliveries(TRADING_DATES)
            ]
            bars = [
                bar
                | {
                    "amount": self.mostly(
                        bar["amount"], [2**63 - 1, 2**63, 2**64 - 1], 0.1
                    )
                }
                for bar in bars
            ]
            table = pa.Table.from_pylist(bars, ARCHIVE_SCHEMA)
            table = self.mostly(
                table,
                [table.drop_columns("open"), table.select(table.column_names[::-1])],
                0.3,
            )
            content = to_arrow_bytes(
                table, self.random.choice([None, "zstd"]), self.random.choice([None, 7])
            )
            contents.append(self.mostly(content, [content[:-9]], 0.15))
        return [{"content": content} for content in contents]

    def csv_file(self, fund: int, columns: list[str]) -> bytes:
        lines = [",".join(HISTORY_HEADERS.get(name, "") for name in columns)]
        for day in self.deliveries(TRADING_DATES):
            # The second byte of the last character in this name is a backslash in GBK.
            cells = self.quote(fund, day) | {
                "code": f"{fund:06d}.SZ",
                "dt": day,
                "name": '"示例,""甲""錦"',
            }
            line = ",".join(
                self.mostly(str(cells.get(name, "")), EDGE_CASE_CELLS)
                for name in columns
            )
            lines.append(
                self.mostly(
                    line,
                    ["", "数据来源：示例", ",,,", lines[0], line + ",more,cells"],
                    0.08,
                )
            )
        content = self.random.choice(["\n", "\r\n"]).join([*lines, ""]).encode("gbk")
        return self.mostly(
            content,
            [content[: -self.random.randrange(1, 60)], content + b"\xff\xfe\x81"],
            0.5,
        )

    def export_files(self) -> list[dict]:
        header_only = ",".join(SUPPLEMENT_HEADERS.values()).encode("gbk")
        files = [
            (folder, content)
            for folder in ("full", "supplement")
            for content in (b"", b"\r\n", header_only)
        ]
        for fund in self.deliveries(FUNDS):
            columns = self.random.sample(
                [*SUPPLEMENT_HEADERS, "name", "open", ""], self.mostly(8, [6, 7], 0.3)
            )
            files.append(("supplement", self.csv_file(fund, columns)))
            files.append(
                (
                    "full",
                    self.csv_file(fund, ["code", "name", "dt", *HISTORY_NUMBERS, ""]),
                )
            )
        return [
            {"folder": folder, "content": content} | self.landed(TARGET_DATE)
            for folder, content in files
        ]

    def day_export(self) -> list[dict]:
        turnovers = [None, "", " ", "--", " 1,234.56 ", ",", "1\t", "NaN"]
        return [
            {
                "code": self.mostly(f"{fund:06d}.OF", EDGE_CASE_CODES, 0.1),
                "name": self.mostly("示例", EDGE_CASE_NAMES, 0.6),
            }
            | {
                name: self.mostly(
                    self.price(fund, TRADING_DATES[-1]), EDGE_CASE_DOUBLES, 0.15
                )
                for name in ("close", "netvalue")
            }
            | {"turnover": self.mostly("2.5", turnovers, 0.5)}
            for fund in self.deliveries(FUNDS * 3)
        ] + [{}]

    def record(self, fund: int) -> dict:
        index_code = INDICES[FUNDS.index(fund) % 4]
        listing_dates = [
            None,
            date(1900, 12, 31),
            date(1901, 1, 1),
            date(2025, 1, 10),
            TARGET_DATE,
            TARGET_DATE + timedelta(1),
        ]
        return {
            "name": self.mostly("示例", EDGE_CASE_NAMES, 0.6),
            "tracking": (
                None
                if fund == FUNDS[-1]
                else self.mostly(
                    index_code, [None, index_code.lower(), f" {index_code}", ""], 0.3
                )
            ),
            "type": self.mostly(
                self.random.choice(list(CATEGORIES)), EDGE_CASE_LABELS, 0.2
            ),
            "mer": self.mostly(
                self.random.choice([0.12, 0.15, 0.5]), EDGE_CASE_DOUBLES[:10], 0.15
            ),
            "cer": self.mostly(0.025, EDGE_CASE_DOUBLES[:2], 0.1),
            "listdate": self.mostly(date(2020, 5, 5), listing_dates, 0.4),
            "maturitydate": self.mostly(
                None, [TARGET_DATE - timedelta(1), TARGET_DATE, date(2050, 1, 1)], 0.3
            ),
        }

    def fund_export(self) -> list[dict]:
        funds = self.deliveries(FUNDS[1:] * 3)
        return [
            self.record(fund)
            | {"code": self.mostly(f"{fund:06d}.OF", EDGE_CASE_CODES, 0.15)}
            for fund in funds
        ] + [{}]

    def text_codes(self) -> dict[str, int]:
        return {f"{fund:06d}.OF": fund for fund in FUNDS} | {
            "510050.SH": 510_050,
            "F10050.OF": 7,
            "000300": 300,
        }

    def fund_feed(self) -> list[dict]:
        records = []
        for code, fund in self.text_codes().items():
            record = self.record(fund)
            listing_date = record["listdate"]
            maturity_date = record["maturitydate"]
            record["listdate"] = listing_date and datetime.combine(
                listing_date, self.random.choice([time(0), time(23, 59)])
            )
            record["maturitydate"] = self.mostly(
                maturity_date and str(maturity_date),
                ["", "待定", "2025-02-30", "2050-1-1"],
                0.15,
            )
            records.append(record | {"code": code})
        return self.deliveries(records)

    def sector_members(self) -> list[dict]:
        days = [
            date(2024, 11, 30),
            date(2024, 12, 1),
            date(2024, 12, 31),
            *TRADING_DATES[-8:-1],
        ]
        sectors = ("etf_all", "etf_non_money", "theme_00")
        codes = [*self.text_codes(), "unknown"]
        members = [
            {"sector_id": sector, "dt": day, "code": code}
            for sector in sectors
            for day in days
            for code in codes
        ]
        return self.deliveries(members)

    def value_lists(
        self, quotes: list[dict], columns: tuple[str, ...], corruption_rate: float
    ) -> dict:
        arrays = {
            name: [
                self.mostly(quote[name], EDGE_CASE_DOUBLES, 0.08) for quote in quotes
            ]
            for name in columns
        }
        return {
            name: self.mostly(
                values, [None, values[1:], [*values, 1.0]], corruption_rate
            )
            for name, values in arrays.items()
        }

    def snapshot_responses(self) -> list[dict]:
        responses = []
        for day in TRADING_DATES[-10:] * 5:
            requested = self.random.choices(
                list(self.text_codes().items()), k=self.random.randrange(10)
            )
            responses.append(
                {
                    "dt": day,
                    "codes": self.mostly(
                        [self.mostly(code, [None]) for code, _ in requested], [None]
                    ),
                }
                | self.value_lists(
                    [self.quote(fund, day) for _, fund in requested],
                    SNAPSHOT_NUMBERS,
                    0.01,
                )
                | {
                    "error_code": self.mostly(0, [-1, 7], 0.1 * (day != TARGET_DATE)),
                    **self.landed(day),
                }
            )
        return responses

    def series_responses(self) -> list[dict]:
        responses = []
        for code, fund in list(self.text_codes().items()) * 7:
            days = self.random.choice(
                [TRADING_DATES[:30], TRADING_DATES[20:50], TRADING_DATES[45:]]
            )
            returned_days = self.mostly(self.deliveries(days), [[]])
            responses.append(
                {"code": code, "request_kind": self.mostly("units_nav", ["units"], 0.4)}
                | {
                    "start_dt": days[0],
                    "end_dt": days[-1],
                    "error_code": self.mostly(0, [-1, 7], 0.25),
                }
                | {
                    "times": self.mostly(
                        [self.mostly(day, EDGE_CASE_DATES) for day in returned_days],
                        [None],
                    )
                }
                | self.value_lists(
                    [self.quote(fund, day) for day in returned_days],
                    ("float_unit", "netvalue"),
                    0.1,
                )
                | self.landed(days[0])
            )
        return responses

    def index_quotes(self) -> list[dict]:
        closes = [
            (index_code, day, 1000 * level)
            for index_code, levels in self.levels.items()
            for day, level in levels.items()
        ]
        closes += [("FLAT.IDX", day, 50.0) for day in TRADING_DATES] + [
            ("BLANK.IDX", day, None) for day in TRADING_DATES[:3]
        ]
        closes += [
            ("DOUBLING.IDX", day, 2.0**i) for i, day in enumerate(TRADING_DATES[:25])
        ]
        closes += [
            ("SHORT.IDX", day, close)
            for day, close in zip(TRADING_DATES[-4:], (10.0, 10.3, 10.1, 10.9))
        ]
        return [
            {
                "index_code": self.mostly(index_code, [None], 0.01),
                "dt": self.mostly(day, EDGE_CASE_DATES, 0.005),
            }
            | {
                "close": self.mostly(
                    close, EDGE_CASE_DOUBLES[:4] * 3 + EDGE_CASE_DOUBLES[4:7], 0.02
                ),
                **self.landed(day),
            }
            for index_code, day, close in self.deliveries(closes)
        ] + [{"index_code": "UNDATED.IDX", "close": 1.0}]

    def trading_days(self) -> list[dict]:
        return [{"dt": day} for day in TRADING_DATES]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each table, shuffled so that ID order is independent of dates and landing times."""
    generator = _TableGenerator(seed)
    tables = {name: getattr(generator, name)() for name in TABLE_NAMES}
    return {
        name: generator.random.sample(rows, len(rows)) for name, rows in tables.items()
    }
