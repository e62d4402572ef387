"""NumPy kernels for one correlation search task, comparing two sets of a few hundred series each.

Returns are computed between the dates that both series share, so they are specific to each pair. NaN
represents both missing values and undefined coefficients.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np

# Approximate number of elements per chunk, sized to fit in the CPU cache.
SLAB_CELLS = 32_768

# Approximate number of returns per batch. Pairs in the same batch reuse rankings.
BATCH_CELLS = 524_288

# Approximate number of ranks held in memory at once, as small integers, when computing an all-pairs matrix.
TABLE_CELLS = 2**24

# Ranks per square submatrix used to look up selected pairs. At this size it uses less memory than a batch.
SQUARE_CELLS = 2**23

# Once each series is compared with this many calendars in a submatrix, a pair costs about a third as much as
# computing it individually. The submatrix is therefore worthwhile if at least a third of its pairs are requested.
MIN_SQUARE_CALENDARS = 32
MIN_SQUARE_FILL = 1 / 3

# Below this ratio of centred to raw sum of squares, catastrophic cancellation makes the raw sums unreliable.
MIN_CONDITION = 1e-2


def chunk_slices(rows: int, width: int, cells: int = SLAB_CELLS) -> Iterator[slice]:
    chunk_size = max(cells // max(width, 1), 1)
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def centred_ranks(values: np.ndarray) -> np.ndarray:
    """Return each row's mean-centred ranks, with 0 for missing values. Ties get their average rank."""
    present = ~np.isnan(values)
    width = values.shape[1]
    filled = np.fmin(values, np.inf)
    order = np.argsort(filled, axis=1) + np.arange(len(values))[:, None] * width
    ordered = filled.take(order)
    sorted_ranks = np.arange(width) - (present.sum(axis=1, keepdims=True) - 1) / 2

    is_duplicate = np.zeros(values.shape, bool)
    is_duplicate[:, 1:] = (ordered[:, 1:] == ordered[:, :-1]) & (
        ordered[:, 1:] < np.inf
    )
    tied = np.flatnonzero(is_duplicate | np.roll(is_duplicate, -1))
    tie_group = np.cumsum(~is_duplicate.take(tied)) - 1
    sorted_ranks.put(
        tied,
        (np.bincount(tie_group, sorted_ranks.take(tied)) / np.bincount(tie_group))[
            tie_group
        ],
    )

    ranks = np.empty(values.size)
    ranks[order.ravel()] = sorted_ranks.ravel()
    return ranks.reshape(values.shape) * present


def _centre_rows(values: np.ndarray) -> np.ndarray:
    """Min-max scale and mean-centre each row, with 0 for missing values. A constant row becomes NaN."""
    present = ~np.isnan(values)
    row_min = np.fmin.reduce(values, axis=1, keepdims=True)
    scaled = np.fmax(values - row_min, 0.0) / (
        np.fmax.reduce(values, axis=1, keepdims=True) - row_min
    )
    return (
        scaled - scaled.sum(axis=1, keepdims=True) / present.sum(axis=1, keepdims=True)
    ) * present


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.vecdot(rows, rows))[:, None]


def row_pearson(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the row-wise Pearson correlation of `x` and `y`, which must have NaNs in the same positions."""
    return np.clip(
        np.vecdot(_normalise_rows(_centre_rows(x)), _normalise_rows(_centre_rows(y))),
        -1.0,
        1.0,
    )


def compute_aligned_returns(
    closes: np.ndarray, partner_closes: np.ndarray
) -> np.ndarray:
    """Compute row-wise returns of `closes` between dates shared with `partner_closes`, each stored at its end date."""
    shared = ~(np.isnan(closes) | np.isnan(partner_closes))
    values = closes[shared]
    counts = shared.sum(axis=1)
    prev_values = np.where(
        (values != 0) & (partner_closes != 0)[shared], values, np.nan
    )
    prev_values[np.cumsum(counts)[counts > 0] - 1] = np.nan
    prev_values = np.roll(prev_values, 1)
    returns = np.full(closes.shape, np.nan)
    returns[shared] = (values - prev_values) / prev_values
    return returns


def _find_calendar_representatives(series: np.ndarray) -> np.ndarray:
    """Map each series to the index of the first with NaNs and zeros on the same dates. Such series align identically."""
    first_seen = {}
    calendars = np.hstack([np.isnan(series), series == 0])
    return np.array(
        [
            first_seen.setdefault(calendar.tobytes(), idx)
            for idx, calendar in enumerate(calendars)
        ]
    )


class _ReturnProfiles(NamedTuple):
    """Series aligned to their partners: return `counts`, plus the returns and their ranks as unit `vectors`."""

    of_pair: np.ndarray
    counts: np.ndarray
    vectors: np.ndarray


def _build_return_profiles(
    x: np.ndarray, y: np.ndarray, x_idx: np.ndarray, y_idx: np.ndarray
) -> _ReturnProfiles:
    pair_keys, profile_idx = np.unique(x_idx * len(y) + y_idx, return_inverse=True)
    x_idx, y_idx = np.divmod(pair_keys, len(y))
    counts = np.empty(len(pair_keys), np.int64)
    vectors = np.empty((len(pair_keys), 2, x.shape[1]))
    for chunk in chunk_slices(len(pair_keys), x.shape[1]):
        returns = compute_aligned_returns(x[x_idx[chunk]], y[y_idx[chunk]])
        counts[chunk] = (~np.isnan(returns)).sum(axis=1)
        vectors[chunk, 0], vectors[chunk, 1] = _normalise_rows(
            _centre_rows(returns)
        ), _normalise_rows(centred_ranks(returns))
    return _ReturnProfiles(profile_idx, counts, vectors)


class Coefficients(NamedTuple):
    observations: np.ndarray
    pearson: np.ndarray
    spearman: np.ndarray


class _DateMajorSeries:
    """Series stored with one row per date. A trailing sentinel row lets index -1 mean "no such date"."""

    def __init__(self, series: np.ndarray):
        self.values = np.vstack(
            [np.ascontiguousarray(series.T), np.full(len(series), np.nan)]
        )
        self.present = ~np.isnan(self.values)
        dates = np.arange(len(self.values))[:, None]
        self.latest = np.maximum.accumulate(np.where(self.present, dates, -1), axis=0)
        self.latest[-1] = -1
        self.previous = np.where(self.present, np.roll(self.latest, 1, axis=0), -1)

    def usual_previous(self) -> np.ndarray:
        """Return, for each date, the median previous quote date among the series quoted on it."""
        median_idx = -1 - self.present.sum(axis=1, keepdims=True) // 2
        return np.take_along_axis(np.sort(self.previous, axis=1), median_idx, axis=1)

    def usual_steps(
        self, prev_dates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of steps starting at `prev_dates`, a 0/1 mask of those with valid returns, and the returns."""
        regular = (self.previous == prev_dates) & (prev_dates >= 0)
        prev_values = self.values[prev_dates[:, 0]]
        valid = regular & (prev_values != 0)
        return (
            regular,
            valid.astype(float),
            np.where(valid, (self.values - prev_values) / prev_values, 0.0),
        )


def _sums_over_gaps(
    a: _DateMajorSeries, b: _DateMajorSeries, steps: np.ndarray, b_steps: np.ndarray
) -> np.ndarray:
    """Compute the count and sums (x, y, xx, yy, xy) of returns ending where both `steps` and `b_steps` are true."""
    width = b.values.shape[1]
    sums = np.zeros((6, a.values.shape[1], width))
    all_series, all_dates = np.nonzero(steps.T)
    for chunk in chunk_slices(len(all_series), width):
        series = all_series[chunk]
        dates = all_dates[chunk]
        start = a.previous[dates, series]
        x_prev = np.repeat(a.values[start, series][:, None], width, axis=1)
        y_prev = b.values[start]

        # If the partner is missing the start date, backtrack each side in turn to the latest shared date.
        step, partner = np.nonzero(b_steps[dates] & np.isnan(y_prev))
        shared_start = start[step]
        pending = np.arange(len(step))
        while len(pending):
            earlier = a.latest[
                b.latest[shared_start[pending], partner[pending]], series[step[pending]]
            ]
            changed = earlier != shared_start[pending]
            shared_start[pending] = earlier
            pending = pending[changed]
        x_prev[step, partner] = a.values[shared_start, series[step]]
        y_prev[step, partner] = b.values[shared_start, partner]

        valid = b_steps[dates] & (np.abs(x_prev) > 0) & (y_prev != 0)
        x = np.where(valid, (a.values[dates, series][:, None] - x_prev) / x_prev, 0.0)
        y = np.where(valid, (b.values[dates] - y_prev) / y_prev, 0.0)
        unique_series = np.unique(series)
        series_indicator = (unique_series[:, None] == series).astype(float)
        for total, term in zip(sums, (valid.astype(float), x, y, x * x, y * y, x * y)):
            total[unique_series] += series_indicator @ term
    return sums


class _ReturnIntervals:
    """The (start, end) dates of returns for one calendar when aligned to each of several partner calendars.

    Most intervals are regular, linking consecutive quote dates of the series. The rest span a gap in a partner.
    """

    def __init__(self, closes: np.ndarray, present: np.ndarray, nonzero: np.ndarray):
        dates = np.flatnonzero(~np.isnan(closes))
        steps = np.flatnonzero(closes[dates[:-1]] != 0)
        starts = dates[steps]
        self._plain_ends = dates[steps + 1]
        self._is_shared = nonzero[starts] & present[self._plain_ends]

        # A gap interval extends from the last date of one run of shared dates to the first date of the next.
        shared = np.zeros((present.shape[1], len(dates) + 1), bool)
        shared[:, :-1] = present[dates].T
        partners, edges = np.divmod(
            np.flatnonzero(np.diff(shared.ravel(), prepend=False)), shared.shape[1]
        )
        before = dates[edges[1:-1:2] - 1]
        after = dates[edges[2::2]]
        gap_partners = partners[2::2]
        gaps = np.flatnonzero(
            (partners[1:-1:2] == gap_partners)
            & (closes[before] != 0)
            & nonzero[before, gap_partners]
        )
        self._leapers = gap_partners[gaps]
        self._leap_ends = after[gaps]
        gap_keys, gap_idx = np.unique(
            before[gaps] * len(closes) + self._leap_ends, return_inverse=True
        )
        self._leaps = len(steps) + gap_idx
        self._starts, self._ends = np.hstack(
            [(starts, self._plain_ends), np.divmod(gap_keys, len(closes))]
        )

    def ranks(self, closes: np.ndarray) -> np.ndarray:
        """Return twice the `centred_ranks` of a series' aligned returns, with one row per partner.

        The returns of all intervals are sorted once. Each rank then counts the lower returns shared with the partner.
        """
        returns = (closes[self._ends] - closes[self._starts]) / closes[self._starts]
        order = np.argsort(returns)
        positions = np.empty(len(returns), int)
        positions[order], ordered = np.arange(len(order)), returns[order]
        low, high = (
            np.searchsorted(ordered, ordered, side)[positions]
            for side in ("left", "right")
        )

        (num_regular, num_partners), gaps, partners = (
            self._is_shared.shape,
            self._leaps,
            self._leapers,
        )
        counts = np.zeros(
            (len(order) + 1, num_partners + -num_partners % 8), _rank_dtype(len(closes))
        )
        (
            counts[positions[:num_regular] + 1, :num_partners],
            counts[positions[gaps] + 1, partners],
        ) = (self._is_shared, 1)
        # Counts never overflow their dtype, so adjacent columns can be summed together as one packed uint64.
        counts = np.cumsum(counts.view(np.uint64), axis=0).view(counts.dtype)[
            :, :num_partners
        ]

        ranks = np.zeros((len(closes), num_partners), counts.dtype)
        total = counts[-1]
        ranks[self._plain_ends] = (
            counts[low[:num_regular]] + counts[high[:num_regular]] - total
        ) * self._is_shared
        ranks[self._leap_ends, partners] = (
            counts[low[gaps], partners] + counts[high[gaps], partners] - total[partners]
        )
        return ranks.T


def _rank_dtype(days: int) -> np.dtype:
    return np.min_scalar_type(-2 * days)


def _distinct_calendars(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative series per distinct calendar, and the calendar ID of each input series."""
    representatives, calendar_ids = np.unique(
        _find_calendar_representatives(series), return_inverse=True
    )
    return series[representatives], calendar_ids


def _iter_aligned_ranks(
    closes: np.ndarray, cal_ids: np.ndarray, partners: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index of `closes` with its return ranks aligned to all `partners`, grouped by calendar ID."""
    by_date = np.ascontiguousarray(partners.T)
    present = ~np.isnan(by_date)
    nonzero = np.abs(by_date) > 0
    for group in (np.flatnonzero(cal_ids == cal_id) for cal_id in np.unique(cal_ids)):
        intervals = _ReturnIntervals(closes[group[0]], present, nonzero)
        yield from ((idx, intervals.ranks(closes[idx])) for idx in group)


def _pairwise_spearman(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the Spearman correlation of every row of `x` with every row of `y`."""
    spearman, (y_calendars, y_cal_ids) = np.empty(
        (len(x), len(y))
    ), _distinct_calendars(y)
    for chunk in chunk_slices(len(x), y_calendars.size, TABLE_CELLS):
        x_calendars, x_cal_ids = _distinct_calendars(x[chunk])
        x_ranks = np.empty((len(y_calendars), *x[chunk].shape), _rank_dtype(x.shape[1]))
        for row, ranks in _iter_aligned_ranks(x[chunk], x_cal_ids, y_calendars):
            x_ranks[:, row] = ranks
        for cal_id, group in groupby(
            _iter_aligned_ranks(y, y_cal_ids, x_calendars),
            lambda item: y_cal_ids[item[0]],
        ):
            a = x_ranks[cal_id].astype(float)
            sum_squares = np.vecdot(a, a)
            for column, ranks in group:
                b = ranks.astype(float, order="C")
                spearman[chunk, column] = np.vecdot(a, b[x_cal_ids]) / np.sqrt(
                    sum_squares * np.vecdot(b, b)[x_cal_ids]
                )
    return np.clip(spearman, -1.0, 1.0)


class PairBatch:
    """The pairs between two sets of series, given as matrices with one row per series over `days`.

    `left` and `right` map matrix rows to series indices in the tile. A pair is identified by its two row indices.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        days: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
    ):
        self.left = left
        self.right = right
        self.days = days
        self._x, self._y = x, y

    @cached_property
    def pairs(self) -> np.ndarray:
        """Mask of pairs to evaluate: all of them, or the strict upper triangle if both sides are the same series."""
        mask = np.ones((len(self.left), len(self.right)), bool)
        return np.triu(mask, 1) if self.left is self.right else mask

    def returns(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the aligned returns of the given pairs in chunks."""
        for chunk in chunk_slices(len(rows), len(self.days)):
            x = self._x[rows[chunk]]
            y = self._y[columns[chunk]]
            yield chunk, compute_aligned_returns(x, y), compute_aligned_returns(y, x)

    def coefficients(self, rows: np.ndarray, columns: np.ndarray) -> Coefficients:
        """Compute both correlations for the given pairs. Ranking is expensive, so prefilter with `pearson`.

        Each series is ranked once per partner calendar rather than once per partner.
        """
        observations = np.empty(len(rows), np.int64)
        correlations = np.empty((len(rows), 2))
        x_reps = _find_calendar_representatives(self._x)[rows]
        y_reps = _find_calendar_representatives(self._y)[columns]
        calendar_order = np.lexsort((y_reps, x_reps))
        for batch in chunk_slices(len(rows), len(self.days), BATCH_CELLS):
            pairs = calendar_order[batch]
            x = _build_return_profiles(self._x, self._y, rows[pairs], y_reps[pairs])
            y = _build_return_profiles(self._y, self._x, columns[pairs], x_reps[pairs])
            observations[pairs] = x.counts[x.of_pair]
            for chunk in chunk_slices(len(pairs), len(self.days)):
                correlations[pairs[chunk]] = np.vecdot(
                    x.vectors[x.of_pair[chunk]], y.vectors[y.of_pair[chunk]]
                )
            # Free these profiles before the next batch is allocated, to limit peak memory.
            del x, y
        correlations[np.isnan(correlations).any(axis=1)] = np.nan
        return Coefficients(observations, *np.clip(correlations, -1.0, 1.0).T)

    def crowded_spearman(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute Spearman correlations where the given pairs densely fill a submatrix, returning NaN for the rest.

        Each series is sorted once per submatrix, whereas `coefficients` sorts it once per partner calendar.
        """
        spearman = np.full(len(rows), np.nan)
        side_length = max(math.isqrt(SQUARE_CELLS // len(self.days)), 1)
        submatrix_ids = rows // side_length * len(self.right) + columns // side_length
        for submatrix_id in np.flatnonzero(
            np.bincount(submatrix_ids) >= MIN_SQUARE_FILL * MIN_SQUARE_CALENDARS**2
        ):
            pairs = np.flatnonzero(submatrix_ids == submatrix_id)
            left, row_idx = np.unique(rows[pairs], return_inverse=True)
            right, column_idx = np.unique(columns[pairs], return_inverse=True)
            x, y = self._x[left], self._y[right]
            num_calendars = min(
                len(set(_find_calendar_representatives(series))) for series in (x, y)
            )
            if num_calendars >= MIN_SQUARE_CALENDARS and len(
                pairs
            ) >= MIN_SQUARE_FILL * len(left) * len(right):
                spearman[pairs] = _pairwise_spearman(x, y)[row_idx, column_idx]
        return spearman

    def table(self) -> Coefficients:
        """Compute `coefficients` for all `pairs` in row-major order, reusing each sort across partner calendars."""
        (observations, pearson), spearman = self.pearson(), _pairwise_spearman(
            self._x, self._y
        )
        spearman[np.isnan(pearson)] = np.nan
        return Coefficients(
            observations[self.pairs], pearson[self.pairs], spearman[self.pairs]
        )

    def pearson(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the return count and Pearson correlation of every pair, as two matrices.

        On most dates both series have the same previous date, so their returns are summed with matrix
        products. Only the few returns that span a gap are computed per partner.
        """
        a = _DateMajorSeries(self._x)
        b = _DateMajorSeries(self._y)
        prev_dates = a.usual_previous()
        regular_a, has_x, x = a.usual_steps(prev_dates)
        regular_b, has_y, y = b.usual_steps(prev_dates)
        products = (
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        )
        sums = _sums_over_gaps(a, b, (a.previous >= 0) & ~regular_a, b.previous >= 0)
        swapped_sums = _sums_over_gaps(b, a, (b.previous >= 0) & ~regular_b, regular_a)
        for total, (u, v), swapped_idx in zip(sums, products, (0, 2, 1, 4, 3, 5)):
            total += u.T @ v + swapped_sums[swapped_idx].T

        count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
        centred_xx = sum_xx - sum_x**2 / count
        centred_yy = sum_yy - sum_y**2 / count
        scale = np.sqrt(centred_xx * centred_yy)
        eligible = self.pairs & (count >= 2) & (sum_xx != 0) & (sum_yy != 0)
        pearson = np.where(
            eligible,
            np.clip((sum_xy - sum_x * sum_y / count) / scale, -1.0, 1.0),
            np.nan,
        )

        is_stable = (
            (centred_xx > MIN_CONDITION * sum_xx)
            & (centred_yy > MIN_CONDITION * sum_yy)
            & np.isfinite(scale)
        )
        rows, columns = np.nonzero(eligible & ~is_stable)
        for chunk, x, y in self.returns(rows, columns):
            pearson[rows[chunk], columns[chunk]] = row_pearson(x, y)
        return count.astype(np.int64), pearson
