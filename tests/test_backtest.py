from datetime import date, datetime

import pytest

from fundmill.jobs.research import run_momentum_backtest
from fundmill.sources.landed import LandedTables
from tests.comparison import assert_same_rows
from tests.tables import write_tables

MONTH_ENDS = [date(2024, month, 28) for month in range(1, 7)]
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)

# Closing prices for January to June. Fund 3 matures in May, fund 4 is listed in May, and fund 5 has no January price.
CLOSES = {
    1: [100, 100, 100, 200, 100, 150],
    2: [100, 100, 100, 100, 400, 200],
    3: [100, 100, 100, 100, None, None],
    4: [100, 100, 100, 900, 200, 200],
    5: [None, 100, 100, 100, 50, 100],
}


@pytest.fixture
def tables(spark, tmp_path) -> LandedTables:
    date_overrides = {
        3: {"maturitydate": "2024-05-10"},
        4: {"listdate": datetime(2024, 5, 2)},
    }
    fund_by_code = {f"{fund:06d}.OF": fund for fund in CLOSES} | {"000001.SH": 1}
    defaults = {"type": "商品型基金", "listdate": datetime(2020, 1, 1)}
    folder = write_tables(
        tmp_path / "tables",
        primary_bars=[
            {"code": fund, "dt": day, "close": close}
            for fund, closes in CLOSES.items()
            for day, close in zip(MONTH_ENDS, closes)
        ],
        fund_feed=[
            defaults | {"code": code} | date_overrides.get(fund, {})
            for code, fund in fund_by_code.items()
        ],
        sector_members=[
            {"sector_id": "etf_all", "dt": MONTH_ENDS[0], "code": code}
            for code in fund_by_code
        ],
        trading_days=[{"dt": day} for day in MONTH_ENDS],
    )
    return LandedTables(spark, folder)


def test_portfolios_avoid_lookahead_and_survivorship_bias(tables, outputs):
    returns_df = run_momentum_backtest(tables, outputs, portfolios=2)
    assert_same_rows(
        outputs.table("momentum_members")
        .read()
        .select("month", "portfolio", "code", "fund_return"),
        [(MAY, 1, 1, -0.5), (MAY, 1, 2, 3.0), (MAY, 2, 3, 0.0)]
        + [(JUNE, 1, 2, -0.5), (JUNE, 1, 4, 0.0), (JUNE, 2, 1, 0.5), (JUNE, 2, 5, 1.0)],
    )
    assert_same_rows(
        returns_df,
        [
            (MAY, 1, 2, 1.25, 2.25),
            (MAY, 2, 1, 0.0, 1.0),
            (JUNE, 1, 2, -0.25, 1.6875),
            (JUNE, 2, 2, 0.75, 1.75),
        ],
    )
