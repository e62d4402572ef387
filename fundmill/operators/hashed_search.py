"""Approximate linked-pair search that uses locality-sensitive hashing (LSH) to skip most comparisons.

1. Window. Assign each series to the few windows in which it overlaps others. A pair's window is split into as many
   steps as the sparser series can fill, so that gaps in either series have little effect on a step's return.
2. Hash. Within a window, assign each vector of ranked returns to the buckets (`cells`) of its nearest random
   directions. Each direction combines two halves, so many directions need few dot products (Becker et al., "New
   Directions in Nearest Neighbor Searching", 2016). Strongly correlated series collide with high probability.
3. Filter. Shuffle only a sketch of each vector, and only to buckets that contain a potential match for that window.
   Each bucket emits the pairs with similar sketches as candidates.
4. Verify. Compute exact correlations for the candidates only.

Where a series has too few quotes even for the coarsest steps, it is compared exactly with the series it overlaps there.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.operators.correlation import (
    NEAR_IDENTICAL,
    make_link_visitor,
    pair_schema,
)
from fundmill.operators.listed_pairs import filter_linked_pairs
from fundmill.operators.overlaps import (
    BOTH_ENDS,
    MIN_OVERLAP,
    STEP_COUNTS,
    Overlaps,
    span_boundary_mask,
    find_surrounding_quote_dates,
    compute_shared_windows,
    compute_step_boundaries,
    build_fallback_groups,
)
from fundmill.operators.patches import centred_ranks, compute_aligned_returns
from fundmill.operators.tiles import (
    Tile,
    to_list_array,
    compare_between,
    compare_blocks,
    plan_blocks,
)
from fundmill.tasks import Batches, column_type_ddl
from fundmill.workspace import checkpoint, run_concurrently, stage

CELLS_PER_TABLE = 3

# The number of directions scales with the series count so that each series has about this many collisions per window.
PARTNERS_PER_WINDOW = 1_100
MIN_DIRECTIONS = 16

# Sketches omit the ends of an overlap and interpolate across gaps, so they may underestimate a correlation by this
# much, plus the sampling error of their steps.
SKETCH_SLACK = 0.2

# Maps each window to the step counts below the maximum that its series require.
CoarseSteps = Mapping[tuple[int, int], Sequence[int]]


def _rank_returns(closes: np.ndarray) -> np.ndarray:
    """Rank each row's returns between consecutive dates, spreading a return that spans a gap evenly over its dates."""
    prev_idx, next_idx = find_surrounding_quote_dates(closes)
    with np.errstate(all="ignore"):
        return np.take_along_axis(
            centred_ranks(compute_aligned_returns(closes, closes)), next_idx, axis=1
        ) / (next_idx - prev_idx)


def _build_sketches(ranked_returns: np.ndarray, steps: int) -> np.ndarray:
    """Sum each row's ranked returns per step and quantise the sums to int8."""
    sums = np.add.reduceat(
        ranked_returns,
        compute_step_boundaries(ranked_returns.shape[1], steps)[:-1],
        axis=1,
    )
    return np.rint(
        127 * sums / np.maximum(np.abs(sums).max(axis=1, keepdims=True), 1e-9)
    ).astype(np.int8)


def _cells(sketches: np.ndarray, tables: int, side: int, seed: int) -> np.ndarray:
    """Return each sketch's bucket IDs: its nearest `CELLS_PER_TABLE` of `side * side` directions per hash table."""
    rng = np.random.default_rng(seed)
    top_indices = []
    top_scores = []
    for subvectors in (sketches[:, ::2], sketches[:, 1::2]):
        directions = rng.standard_normal(
            (subvectors.shape[1], tables * side), np.float32
        )
        projections = (
            subvectors @ (directions / np.linalg.norm(directions, axis=0))
        ).reshape(-1, side)
        top_indices.append(np.argsort(projections, axis=1)[:, -CELLS_PER_TABLE:])
        top_scores.append(np.take_along_axis(projections, top_indices[-1], axis=1))
    bucket_ids = (top_indices[0][:, :, None] * side + top_indices[1][:, None]).reshape(
        len(projections), -1
    )
    order = np.argsort(
        (top_scores[0][:, :, None] + top_scores[1][:, None]).reshape(
            len(projections), -1
        ),
        axis=1,
    )
    top_buckets = np.take_along_axis(
        bucket_ids, order[:, -CELLS_PER_TABLE:], axis=1
    ).reshape(len(sketches), -1)
    return top_buckets + np.repeat(np.arange(tables) * side**2, CELLS_PER_TABLE)


def _collect_coarse_steps(members: DataFrame) -> CoarseSteps:
    """Collect each window's coarse step counts. The result size is bounded by the calendar, not the series count."""
    window_steps = (
        members.where(F.col("own_steps").isin(*STEP_COUNTS[:-1]))
        .groupBy("window")
        .agg(F.collect_set("own_steps"))
    )
    return {tuple(window): steps for window, steps in window_steps.collect()}


def with_hash_buckets(
    series: DataFrame, overlaps: Overlaps, coarse_steps: CoarseSteps, seed: int = 0
) -> DataFrame:
    """Return each packed series' `key`, `sketch` and buckets (`cells`) per `window`, with the enclosing `span`.

    Emits one row at the series' own step count, flagged `is_finest`, and one for each lower count in `coarse_steps`.
    """
    side, max_window_series = math.isqrt(MIN_DIRECTIONS), overlaps.busiest
    # Smaller buckets separate more true pairs, so add hash tables to maintain recall.
    while (
        max_window_series
        * (tables := math.ceil(1.5 * math.log2(side)))
        * (CELLS_PER_TABLE / side) ** 2
        > PARTNERS_PER_WINDOW
    ):
        side += 1

    def assign_buckets(batches: Batches) -> Batches:
        for (start, end), members, closes in overlaps.by_window(batches):
            ranked_returns = _rank_returns(closes)
            own_steps = members["own_steps"].to_numpy()
            passthrough = {name: members[name] for name in ("key", "window", "span")}
            for steps in (*coarse_steps.get((start, end), ()), STEP_COUNTS[-1]):
                namespace_id = (start * len(overlaps.days) + end) * len(
                    STEP_COUNTS
                ) + STEP_COUNTS.index(steps)
                sketches = _build_sketches(ranked_returns, steps)
                buckets = (
                    _cells(sketches, tables, side, seed)
                    + namespace_id * tables * side**2
                )
                hashed = {
                    "is_finest": own_steps == steps,
                    "cells": to_list_array(buckets),
                    "sketch": to_list_array(sketches),
                }
                yield pa.record_batch(passthrough | hashed).filter(
                    (own_steps >= steps) & sketches.any(axis=1)
                )

    fields_ddl = "window array<bigint>, span array<bigint>, is_finest boolean, cells array<bigint>, sketch array<byte>"
    return series.mapInArrow(
        assign_buckets, f"key {column_type_ddl(series, 'key')}, {fields_ddl}"
    )


def _is_first_collision(tile: Tile, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Check whether this is each pair's lowest shared bucket, in the window and step count assigned to that pair."""
    spans = tile.matrix("span")
    is_finest = np.asarray(tile.series["is_finest"])
    unique_series, series_idx = np.unique(np.append(a, b), return_inverse=True)
    lower_buckets = tile.take("lower_cells", unique_series)
    unique_buckets, bucket_idx = np.unique(
        pc.list_flatten(lower_buckets), return_inverse=True
    )
    membership = np.zeros((len(unique_series), len(unique_buckets)), np.float32)
    membership[np.asarray(pc.list_parent_indices(lower_buckets)), bucket_idx] = 1
    is_lowest = (membership @ membership.T)[
        series_idx[: len(a)], series_idx[len(a) :]
    ] == 0
    is_pair_window = (
        compute_shared_windows(spans[a], spans[b]) == tile.matrix("window")[0]
    ).all(axis=1)
    return is_lowest & is_pair_window & (is_finest[a] | is_finest[b])


def plan_bucket_members(hashed_df: DataFrame) -> tuple[DataFrame, int]:
    """Replicate the sketches from `with_hash_buckets` to each bucket (`cell`) in which they can form a pair.

    Returns the replicated rows, with each bucket's `blocks`, and the task count.

    A long series appears in the window of every shorter one, but is only needed in buckets that contain such a series.
    Replication therefore scales with its potential matches, not with the number of windows. Buckets are pruned using
    row IDs, before any sketch is copied.
    """
    hashed_df = stage(
        hashed_df.withColumns(
            {"row": F.monotonically_increasing_id(), "ends": span_boundary_mask()}
        )
    )
    entries = hashed_df.select("row", "ends", F.explode("cells").alias("cell"))
    keep_all = F.max("ends") == BOTH_ENDS
    member_count = F.when(keep_all, F.count("*")).when(
        F.bit_or("ends") == BOTH_ENDS, F.expr("count_if(ends > 0)")
    )
    bucket_sizes = (
        entries.groupBy("cell")
        .agg(keep_all.alias("takes_all"), member_count.alias("members"))
        .where("members > 1")
    )
    buckets, num_tasks = plan_blocks(
        stage(bucket_sizes).withColumn("points", F.col("members") * STEP_COUNTS[-1])
    )

    required_entries = entries.join(buckets, "cell").where("takes_all OR ends > 0")
    assignments = required_entries.groupBy("row").agg(
        F.collect_list(F.struct("cell", "blocks")).alias("seats")
    )
    replicated_df = hashed_df.join(assignments.hint("merge"), "row").select(
        "*", F.inline("seats")
    )
    lower_buckets_expr = "transform(filter(cells, other -> other < cell), other -> int(cell - other)) AS lower_cells"
    passthrough = "cell", "blocks", "key", "window", "span", "is_finest", "sketch"
    return replicated_df.selectExpr(*passthrough, lower_buckets_expr), num_tasks


def _find_candidate_pairs(hashed_df: DataFrame, threshold: float) -> DataFrame:
    """Return (`key`, `partner`) pairs with similar sketches, emitted from the first bucket in which they collide.

    `key` is the series with the shorter span. Short series produce many false positives and are cheaper to shuffle.
    """

    def visit_tile(tile: Tile) -> Iterator[dict[str, pa.Array]]:
        sketches = tile.matrix("sketch").astype(np.float32)
        lengths = np.diff(tile.matrix("span")).ravel()
        sketches /= np.linalg.norm(sketches, axis=1, keepdims=True)
        min_similarity = threshold - SKETCH_SLACK - sketches.shape[1] ** -0.5
        for left, right in tile.strip_pairs():
            is_similar = sketches[left] @ sketches[right].T > min_similarity
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if left is right else is_similar
            )
            if len(rows):
                is_first = _is_first_collision(tile, left[rows], right[columns])
                a = left[rows[is_first]]
                b = right[columns[is_first]]
                shorter, longer = np.where(lengths[a] <= lengths[b], (a, b), (b, a))
                yield {
                    "key": tile.take("key", shorter),
                    "partner": tile.take("key", longer),
                }

    (members, num_tasks), key_type = plan_bucket_members(hashed_df), column_type_ddl(
        hashed_df, "key"
    )
    return compare_blocks(
        members, visit_tile, f"key {key_type}, partner {key_type}", ["cell"], num_tasks
    )


def approx_linked_pairs(
    series: DataFrame,
    threshold: float = NEAR_IDENTICAL,
    min_observations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Approximate `linked_pairs`. May miss a few pairs, but returns exact coefficients and no false positives.

    Short or sparse series and rarely quoted dates are all included. Only pairs in which a sparse series has at most
    a few dozen quotes in the overlap are compared exhaustively, so those pairs are never missed.
    """
    if min_observations < MIN_OVERLAP:
        raise ValueError(
            f"Hashing needs pairs with at least {MIN_OVERLAP} returns. Use `linked_pairs` for fewer."
        )
    series = checkpoint(series.where(F.size("days") > min_observations))
    overlaps = Overlaps.of(series, min_observations)
    members = stage(overlaps.members(series))
    schema = pair_schema(series)

    def run_lsh_search() -> DataFrame:
        candidates = _find_candidate_pairs(
            with_hash_buckets(series, overlaps, _collect_coarse_steps(members), seed),
            threshold,
        )
        return filter_linked_pairs(series, candidates, threshold, min_observations)

    def run_exact_fallback() -> DataFrame:
        visitor = make_link_visitor(threshold, min_observations)
        sparse_series, partners = (
            series.join(side, "key") for side in build_fallback_groups(members)
        )
        return compare_between(
            sparse_series, partners, visitor, schema, by=["meeting"]
        ).where("first != second")

    lsh_pairs, fallback_pairs = run_concurrently(
        series.sparkSession, run_lsh_search, run_exact_fallback
    )
    # Deduplicate: a pair can be found from either side, and series with gaps have multiple spans and windows.
    return lsh_pairs.unionByName(fallback_pairs).dropDuplicates(["first", "second"])
