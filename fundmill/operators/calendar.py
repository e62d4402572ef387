"""Trading-day arithmetic, implemented with array lookups to avoid range joins."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.columns import ColumnOrName, integer_array

# About 400 years of trading days. The calendar is embedded in the query plan, so its size is capped.
MAX_TRADING_DAYS = 100_000


class TradingCalendar:
    """An exchange's trading days, numbered from 1."""

    def __init__(self, trading_days: DataFrame):
        rows = (
            trading_days.dropna().select(F.unix_date("dt")).take(MAX_TRADING_DAYS + 1)
        )
        if len(rows) > MAX_TRADING_DAYS:
            raise ValueError(
                f"A trading calendar may have at most {MAX_TRADING_DAYS} days"
            )
        days = sorted({row[0] for row in rows})
        self._eve, self._last = (days[0] - 1, days[-1]) if days else (0, 0)
        calendar_days = np.arange(self._eve, self._last + 1)
        self._length = len(days)
        self._days = integer_array(days)
        self._counts = integer_array(
            np.searchsorted(days, calendar_days, side="right").tolist()
        )

    def __len__(self) -> int:
        return self._length

    def days_through(self, day: ColumnOrName) -> Column:
        """Count the trading days on or before `day`, which may be any date."""
        offset = (
            F.least(F.greatest(F.unix_date(day), F.lit(self._eve)), F.lit(self._last))
            - self._eve
        )
        return F.when(F.isnotnull(day), F.get(self._counts, offset))

    def days_before(self, day: ColumnOrName) -> Column:
        return self.days_through(F.date_sub(day, 1))

    def is_open(self, day: ColumnOrName) -> Column:
        return self.days_through(day) > self.days_before(day)

    def day(self, day_number: Column) -> Column:
        """Return the date of trading day `day_number`, or null if it is out of range."""
        return F.date_from_unix_date(
            F.get(self._days, (day_number - 1).cast("int")).cast("int")
        )
