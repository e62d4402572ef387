"""Compute the time windows in which series overlap, and the step resolution each series supports in them.

Two series can correlate only where their spans overlap, however briefly. Each overlap is trimmed to a grid-aligned
window. Grid spacing scales with overlap length, so a series needs only a few windows to be paired with all others.

Dates are indices into the calendar of all quoted dates. A span or a window is a (start, end) pair of such indices.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.operators.tiles import to_list_array, iter_dense_batches
from fundmill.tasks import Batches, column_type_ddl

# Minimum overlap length, in dates, that is assigned a window.
MIN_OVERLAP = 16

# A gap longer than this multiple of a series' mean quote spacing ends a span. Scattered missing dates rarely reach it.
LONG_GAP_STEPS = 8

# Allowed numbers of steps per window; shorter windows use one step per date. Longer steps absorb short gaps.
STEP_COUNTS = (16, 32, 64)
NO_STEPS = 0

# A series with at least this many dates per return is sparse. Its steps must be long enough for its quotes to explain
# this fraction of the step variance.
SPARSE_SPACING = 2
MIN_EXPLAINED_FRACTION = 0.88

MEMBER_SCHEMA = "window array<bigint>, span array<bigint>, own_steps bigint"

# Bitmask of window boundaries: 1 is the start and 2 is the end.
BOTH_ENDS = 3


def is_sparse(closes: np.ndarray, num_returns: int) -> bool:
    """Check whether any run of `num_returns` returns is sparse, ignoring its longest gap, as spans handle one gap."""
    runs = np.lib.stride_tricks.sliding_window_view(
        np.diff(np.flatnonzero(~np.isnan(closes))), num_returns
    )
    return bool(
        (runs.sum(axis=1) - runs.max(axis=1)).max()
        >= SPARSE_SPACING * (num_returns - 1)
    )


def _find_spans(closes: np.ndarray, num_returns: int) -> list[tuple[int, int]]:
    """Return the full span of a series, followed by its segments between long gaps, if any.

    Sparse series are not segmented, because their step size already accounts for gaps.
    """
    dates = np.flatnonzero(~np.isnan(closes))
    gaps = np.flatnonzero(np.diff(dates) > LONG_GAP_STEPS * np.diff(dates).mean())
    segments = (
        [dates, *np.split(dates, gaps + 1)]
        if gaps.size and not is_sparse(closes, num_returns)
        else [dates]
    )
    return [
        (int(segment[0]), int(segment[-1]))
        for segment in segments
        if segment[-1] - segment[0] >= MIN_OVERLAP
    ]


def compute_shared_windows(
    left_spans: np.ndarray, right_spans: np.ndarray
) -> np.ndarray:
    """Return the shared window for each row of spans, or zeros if none. It covers at least 60% of their overlap."""
    start = np.maximum(left_spans[:, 0], right_spans[:, 0])
    end = np.minimum(left_spans[:, 1], right_spans[:, 1])
    grid = 2 ** np.log2(np.maximum(end - start, MIN_OVERLAP) // 4).astype(int)
    return (
        np.column_stack([start + -start % grid, end - end % grid])
        * (end - start >= MIN_OVERLAP)[:, None]
    )


def compute_step_boundaries(num_intervals: int, num_steps: int) -> np.ndarray:
    """Return the step boundaries for a window with `num_intervals` intervals between consecutive dates."""
    return (
        np.arange(min(num_intervals, num_steps) + 1)
        * num_intervals
        // min(num_intervals, num_steps)
    )


def find_surrounding_quote_dates(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest quoted dates before and after each date interval, defaulting to the window boundaries."""
    present = ~np.isnan(closes)
    dates = np.arange(closes.shape[1])
    before = np.maximum.accumulate(np.where(present, dates, 0), axis=1)[:, :-1]
    after = np.minimum.accumulate(np.where(present, dates, dates[-1])[:, ::-1], axis=1)[
        :, ::-1
    ][:, 1:]
    return before, after


def max_supported_steps(closes: np.ndarray) -> np.ndarray:
    """Return, per row, the largest of `STEP_COUNTS` whose step returns its quotes explain, or `NO_STEPS` if none.

    Under a random walk, a step's return explains the move within a gap in proportion to how much of the gap it covers.
    """
    (before, after), valid = find_surrounding_quote_dates(closes), ~np.isnan(closes)
    weights = (
        np.take_along_axis(valid, before, axis=1)
        & np.take_along_axis(valid, after, axis=1)
    ) / (after - before)
    max_steps = np.full(len(closes), NO_STEPS)
    for num_steps in STEP_COUNTS:
        edges = compute_step_boundaries(closes.shape[1] - 1, num_steps)
        starts = np.repeat(edges[:-1], np.diff(edges))
        ends = np.repeat(edges[1:], np.diff(edges))
        explained_fraction = (
            (np.minimum(after, ends) - np.maximum(before, starts)) * weights
        ).mean(axis=1)
        max_steps[explained_fraction >= MIN_EXPLAINED_FRACTION] = num_steps
    return max_steps


@dataclass(frozen=True)
class Overlaps:
    """Summary of a set of series: calendar (`days`), distinct `spans` and peak daily quote count (`busiest`).

    Its size is bounded by the calendar, not the number of series. Each series needs at least `min_observations` returns.
    """

    days: np.ndarray
    spans: np.ndarray
    busiest: int
    min_observations: int

    @classmethod
    def of(cls, series: DataFrame, min_observations: int) -> "Overlaps":
        quotes_by_day = dict(
            series.select(F.explode("days").alias("day"))
            .groupBy("day")
            .count()
            .collect()
        )
        days = np.array(sorted(quotes_by_day))

        def extract_spans(batches: Batches) -> Batches:
            rows = (
                row for _, closes in iter_dense_batches(batches, days) for row in closes
            )
            task_spans = {
                span for row in rows for span in _find_spans(row, min_observations)
            }
            yield pa.record_batch(
                list(np.array(list(task_spans), np.int64).reshape(-1, 2).T),
                names=["start", "end"],
            )

        spans = (
            series.mapInArrow(extract_spans, "start bigint, end bigint")
            .distinct()
            .toArrow()
        )
        return cls(
            days,
            np.column_stack(spans.columns),
            max(quotes_by_day.values(), default=0),
            min_observations,
        )

    def by_window(
        self, batches: Batches
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch, np.ndarray]]:
        """Yield (window, members, closes) per batch within a task. Members have `key` and `MEMBER_SCHEMA` columns."""
        windows_by_span = {}
        min_obs = self.min_observations
        for batch, closes in iter_dense_batches(batches, self.days):
            members = defaultdict(dict)
            sparse = np.array([is_sparse(row, min_obs) for row in closes])
            for row, span in (
                (row, span)
                for row, vals in enumerate(closes)
                for span in _find_spans(vals, min_obs)
            ):
                if span not in windows_by_span:
                    windows_by_span[span] = np.unique(
                        compute_shared_windows(np.array([span]), self.spans), axis=0
                    )
                for start, end in windows_by_span[span].tolist():
                    members[start, end][row] = span
            members.pop((0, 0), None)
            for (start, end), spans in members.items():
                rows = list(spans)
                window_closes = closes[rows, start : end + 1]
                steps = np.full(len(rows), STEP_COUNTS[-1])
                if sparse[rows].any():
                    steps[sparse[rows]] = max_supported_steps(
                        window_closes[sparse[rows]]
                    )
                bounds = {
                    "window": [(start, end)] * len(rows),
                    "span": list(spans.values()),
                }
                columns = {
                    name: to_list_array(np.array(pairs))
                    for name, pairs in bounds.items()
                }
                member_batch = pa.record_batch(
                    {"key": batch["key"].take(rows), **columns, "own_steps": steps}
                )
                yield (start, end), member_batch, window_closes

    def members(self, series: DataFrame) -> DataFrame:
        """Return one row per series and `window`, with its `key`, enclosing `span` and step count (`own_steps`)."""

        def list_members(batches: Batches) -> Batches:
            return (member_batch for _, member_batch, _ in self.by_window(batches))

        return series.mapInArrow(
            list_members, f"key {column_type_ddl(series, 'key')}, {MEMBER_SCHEMA}"
        )


def _window_ends_mask(tolerance: str) -> Column:
    return F.expr(
        f"IF(window[0] - span[0] < {tolerance}, 1, 0) + IF(span[1] - window[1] < {tolerance}, 2, 0)"
    )


def span_boundary_mask() -> Column:
    """Return a bitmask of the `window` boundaries that a member's `span` may have determined.

    In a pair's shared window, the two masks combine to `BOTH_ENDS`. An overlap is trimmed by less than its grid
    spacing, which divides both boundaries and is at most a third of the window length.
    """
    return _window_ends_mask(
        "least((window[1] - window[0]) / 3, (window[0] | window[1]) & -(window[0] | window[1]))"
    )


def build_fallback_groups(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the keys of `NO_STEPS` members and of their candidate partners in that window, with `meeting` as group ID.

    Each boundary of a pair's window is near a boundary of one of its spans, so two long series are not paired just
    because both overlap a short one. Series no longer than their window are paired with all others in a single group.
    """
    ends = _window_ends_mask("(window[1] - window[0]) / 3")
    group_id = (
        F.when(F.col("ends") == BOTH_ENDS, 0)
        .otherwise(F.xxhash64("window", "ends"))
        .alias("meeting")
    )
    fallback = (
        members.where(F.col("own_steps") == NO_STEPS)
        .withColumn("ends", ends)
        .select("key", group_id)
    )
    complementary_masks = F.filter(
        F.lit(list(range(BOTH_ENDS + 1))),
        lambda mask: mask.bitwiseOR(ends) == BOTH_ENDS,
    )
    partners = members.withColumn("ends", F.explode(complementary_masks)).select(
        "key", group_id
    )
    return (
        fallback.distinct(),
        partners.join(
            fallback.select("meeting").distinct(), "meeting", "semi"
        ).distinct(),
    )
