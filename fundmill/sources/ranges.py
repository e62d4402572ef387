"""Min/max key statistics for stored records, and the predicates that use them for data skipping."""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import TypedDict

import pyarrow as pa
import pyarrow.compute as pc

Key = int | str | date

# Columns for which min/max statistics are collected.
KEY_COLUMNS = ("code", "index_code", "dt")


class RangeStats(TypedDict):
    """Row count and `[min, max]` range of each key column. The range is empty if all values are null."""

    rows: int
    ranges: dict[str, list[int | str]]


def _to_json_key(key: Key) -> int | str:
    """Convert a key to a JSON-serializable value, preserving sort order."""
    return key.isoformat() if isinstance(key, date) else key


def compute_range_stats(batch: pa.RecordBatch) -> RangeStats:
    min_max = {
        name: pc.min_max(batch[name]).as_py().values()
        for name in KEY_COLUMNS
        if name in batch.schema.names
    }
    ranges = {
        name: [_to_json_key(bound) for bound in bounds if bound is not None]
        for name, bounds in min_max.items()
    }
    return {"rows": len(batch), "ranges": ranges}


def merge_range_stats(all_stats: Sequence[RangeStats]) -> RangeStats:
    bounds_by_column: dict[str, list] = {}
    for stats in all_stats:
        for name, bounds in stats["ranges"].items():
            bounds_by_column.setdefault(name, []).extend(bounds)
    ranges = {
        name: [min(bounds), max(bounds)] if bounds else []
        for name, bounds in bounds_by_column.items()
    }
    return {"rows": sum(stats["rows"] for stats in all_stats), "ranges": ranges}


@dataclass(frozen=True)
class Between:
    """Predicate for `low <= column <= high`. A bound of `None` leaves that side unbounded. Nulls never match."""

    column: str
    low: Key | None = None
    high: Key | None = None

    def overlaps(self, min_value: int | str, max_value: int | str) -> bool:
        is_below = self.low is not None and max_value < _to_json_key(self.low)
        return not is_below and (
            self.high is None or min_value <= _to_json_key(self.high)
        )

    def holds(self, values: pa.Array) -> pa.Array:
        checks = ((pc.greater_equal, self.low), (pc.less_equal, self.high))
        return reduce(
            pc.and_kleene,
            (op(values, bound) for op, bound in checks if bound is not None),
            values.is_valid(),
        )


class OneOf:
    """Predicate for `column IN keys`. The keys are serialized with every task, so their number must be bounded."""

    def __init__(self, column: str, keys: Iterable[Key]):
        self.column = column
        self._keys = sorted(set(keys))

    def _first_from(self, min_value: int | str) -> int:
        return bisect_left(self._keys, min_value, key=_to_json_key)

    def overlaps(self, min_value: int | str, max_value: int | str) -> bool:
        first = self._first_from(min_value)
        return first < len(self._keys) and _to_json_key(self._keys[first]) <= max_value

    def holds(self, values: pa.Array) -> pa.Array:
        if values.null_count == len(values):
            return values.is_valid()
        first, last = (
            self._first_from(_to_json_key(bound))
            for bound in pc.min_max(values).as_py().values()
        )
        return pc.is_in(values, pa.array(self._keys[first : last + 1], values.type))


Condition = Between | OneOf


def may_match(stats: RangeStats, conditions: Iterable[Condition]) -> bool:
    """Return False only if no record can satisfy all `conditions`. Columns without statistics are ignored."""
    ranges = stats.get("ranges", {})
    applicable = (
        (condition, ranges[condition.column])
        for condition in conditions
        if condition.column in ranges
    )
    return all(
        bounds and condition.overlaps(*bounds) for condition, bounds in applicable
    )


def matches(batch: pa.RecordBatch, conditions: Iterable[Condition]) -> pa.Array:
    """Return a boolean mask of the records that satisfy all `conditions`. Requires at least one condition."""

    def widen_integers(values: pa.Array) -> pa.Array:
        return values.cast(pa.int64()) if pa.types.is_integer(values.type) else values

    return reduce(
        pc.and_,
        (
            condition.holds(widen_integers(batch[condition.column]))
            for condition in conditions
        ),
    )
