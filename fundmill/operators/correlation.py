"""Exact return correlation search over packed series (see `fundmill.operators.tiles.pack_series`).

Two series are *linked* if the Pearson and Spearman correlations of their returns both exceed a threshold.
The comparison is signed, and pairs with fewer than two returns or with constant returns are never linked.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.operators.components import merge_component_labels
from fundmill.operators.patches import Coefficients, PairBatch, row_pearson
from fundmill.operators.tiles import Tile, TileVisitor, compare_between, compare_within
from fundmill.tasks import column_type_ddl

# Two series are considered nearly identical if both coefficients exceed this threshold.
NEAR_IDENTICAL = 0.91

# The prefilter keeps pairs within this tolerance of the threshold, which far exceeds its rounding error.
SCREEN_MARGIN = 1e-9

# Correlations that agree to this many decimals count as tied.
TIE_DECIMALS = 9

MIN_PAIRS_PER_TRIAL = 256


def pair_schema(series: DataFrame) -> str:
    key_type = column_type_ddl(series, "key")
    return f"first {key_type}, second {key_type}, observations bigint, pearson double, spearman double"


def _get_pair_keys(tile: Tile, a: np.ndarray, b: np.ndarray) -> dict:
    return {
        "first": tile.take("key", np.minimum(a, b)),
        "second": tile.take("key", np.maximum(a, b)),
    }


def _prefilter_pairs(
    batch: PairBatch, threshold: float, min_observations: int = 2
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices, observation counts and Pearson correlations of candidate pairs."""
    observations, pearson = batch.pearson()
    positions = np.nonzero(
        (pearson > threshold - SCREEN_MARGIN) & (observations >= min_observations)
    )
    return *positions, observations[positions], pearson[positions]


def _min_correlation(coefficients: Coefficients) -> np.ndarray:
    return np.minimum(coefficients.pearson, coefficients.spearman)


def _find_linked_positions(
    batch: PairBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns, *_ = _prefilter_pairs(batch, threshold)
    is_linked = _min_correlation(batch.coefficients(rows, columns)) > threshold
    return rows[is_linked], columns[is_linked]


def _correlate_candidates(
    batch: PairBatch, threshold: float, min_observations: int
) -> tuple[np.ndarray, np.ndarray, Coefficients]:
    """Return the row indices, column indices and correlation coefficients of candidate pairs.

    Large groups of pairs are ranked in bulk. The remaining pairs, and those within rounding tolerance of the
    threshold, are computed individually so that a link never depends on the other series in its batch.
    """
    rows, columns, observations, pearson = _prefilter_pairs(
        batch, threshold, min_observations
    )
    coefficients = Coefficients(
        observations, pearson, batch.crowded_spearman(rows, columns)
    )
    recompute = np.isnan(coefficients.spearman) | (
        np.abs(_min_correlation(coefficients) - threshold) <= SCREEN_MARGIN
    )
    for values, pairwise_values in zip(
        coefficients, batch.coefficients(rows[recompute], columns[recompute])
    ):
        values[recompute] = pairwise_values
    return rows, columns, coefficients


def all_correlations(series: DataFrame, block_size: int | None = None) -> DataFrame:
    """Compute both coefficients (null if undefined) for every pair with a shared return. Output size is quadratic."""

    def visit_tile(tile: Tile) -> Iterator[dict]:
        for batch in tile.patches():
            rows, columns = np.nonzero(batch.pairs)
            yield _get_pair_keys(
                tile, batch.left[rows], batch.right[columns]
            ) | batch.table()._asdict()

    return compare_within(
        series, visit_tile, pair_schema(series), block_size=block_size
    ).where("observations > 0")


def make_link_visitor(
    threshold: float, min_observations: int, carry: Sequence[str] = ()
) -> TileVisitor:
    """Build a visitor that yields a tile's linked pairs, prefiltering on Pearson before computing Spearman."""

    def visit_tile(tile: Tile) -> Iterator[dict]:
        for batch in tile.patches():
            rows, columns, coefficients = _correlate_candidates(
                batch, threshold, min_observations
            )
            is_linked = _min_correlation(coefficients) > threshold
            a, b = batch.left[rows[is_linked]], batch.right[columns[is_linked]]
            yield {
                **_get_pair_keys(tile, a, b),
                **{
                    name: values[is_linked]
                    for name, values in coefficients._asdict().items()
                },
                **{name: tile.take(name, a) for name in carry},
            }

    return visit_tile


def linked_pairs(
    series: DataFrame,
    threshold: float = NEAR_IDENTICAL,
    min_observations: int = 2,
    by: Sequence[str] = (),
    block_size: int | None = None,
) -> DataFrame:
    """Return all linked pairs within each `by` group, with `first` < `second`."""
    schema = ", ".join(
        [
            pair_schema(series),
            *(f"{name} {column_type_ddl(series, name)}" for name in by),
        ]
    )
    return compare_within(
        series,
        make_link_visitor(threshold, min_observations, by),
        schema,
        by,
        block_size,
    )


def find_spanning_links(
    series: DataFrame, thresholds: Sequence[float], block_size: int | None = None
) -> DataFrame:
    """For each `threshold`, return edges (`first`, `second`) with the same components as the full link graph.

    Each tile skips pairs that are already connected and emits at most one edge per series. A cluster of n
    duplicates therefore costs about n rank computations per tile, compared with n^2/2 for `linked_pairs`.
    """
    cutoffs = np.asarray(thresholds, float)

    def visit_tile(tile: Tile) -> Iterator[dict]:
        vertex_ids = np.arange(tile.series.num_rows)
        labels = np.tile(vertex_ids, (len(cutoffs), 1))
        for batch in tile.patches():
            _, pearson = batch.pearson()
            pending = np.argwhere(pearson > cutoffs.min() - SCREEN_MARGIN)
            # Randomise the order so that the first few chunks connect most of a dense cluster.
            pending = pending[np.random.default_rng(0).permutation(len(pending))]
            while len(pending):
                rows, columns = pending.T
                is_candidate = pearson[rows, columns] > cutoffs[:, None] - SCREEN_MARGIN
                labels_differ = (
                    labels[:, batch.left[rows]] != labels[:, batch.right[columns]]
                )
                pending = pending[(is_candidate & labels_differ).any(axis=0)]
                chunk, pending = np.split(
                    pending, [max(MIN_PAIRS_PER_TRIAL, len(batch.left))]
                )
                rows, columns = chunk.T
                min_correlation = _min_correlation(batch.coefficients(rows, columns))
                for cutoff_idx, is_linked in enumerate(
                    min_correlation > cutoffs[:, None]
                ):
                    a = batch.left[rows[is_linked]]
                    b = batch.right[columns[is_linked]]
                    labels[cutoff_idx] = merge_component_labels(
                        labels[cutoff_idx], a, b
                    )
        for cutoff, roots in zip(cutoffs, labels):
            non_roots = np.flatnonzero(roots != vertex_ids)
            yield _get_pair_keys(tile, roots[non_roots], non_roots) | {
                "threshold": np.full(len(non_roots), cutoff)
            }

    key_type = column_type_ddl(series, "key")
    return compare_within(
        series,
        visit_tile,
        f"threshold double, first {key_type}, second {key_type}",
        block_size=block_size,
    )


def build_adjacency_lists(
    series: DataFrame, threshold: float = NEAR_IDENTICAL, block_size: int | None = None
) -> DataFrame:
    """Return all links in both directions, as rows of a `vertex` and up to a few hundred of its `neighbours`.

    `root` is a series in the same component as `vertex`. The (`vertex`, `root`) edges alone preserve all components.
    """

    def visit_tile(tile: Tile) -> Iterator[dict]:
        roots = np.arange(tile.series.num_rows)
        for batch in tile.patches():
            rows, columns = _find_linked_positions(batch, threshold)
            a, b = batch.left[rows], batch.right[columns]
            roots = merge_component_labels(roots, a, b)
            src = np.concatenate([a, b])
            dst = np.concatenate([b, a])
            vertices, counts = np.unique(src, return_counts=True)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            yield {
                "vertex": tile.take("key", vertices),
                "neighbours": pa.ListArray.from_arrays(
                    offsets, tile.take("key", dst[np.argsort(src)])
                ),
                "root": tile.take("key", roots[vertices]),
            }

    key_type = column_type_ddl(series, "key")
    return compare_within(
        series,
        visit_tile,
        f"vertex {key_type}, neighbours array<{key_type}>, root {key_type}",
        block_size=block_size,
    )


def linked_pairs_by_quarter(
    series: DataFrame, threshold: float = NEAR_IDENTICAL, block_size: int | None = None
) -> DataFrame:
    """Compute each linked pair's Pearson correlation per calendar `quarter`, grouping returns by end date."""

    def visit_tile(tile: Tile) -> Iterator[dict]:
        for batch in tile.patches():
            rows, columns = _find_linked_positions(batch, threshold)
            quarters = (
                batch.days.astype("datetime64[D]")
                .astype("datetime64[3M]")
                .astype("datetime64[D]")
            )
            for chunk, x, y in batch.returns(rows, columns):
                pair_keys = _get_pair_keys(
                    tile, batch.left[rows[chunk]], batch.right[columns[chunk]]
                )
                for quarter in np.unique(quarters):
                    in_quarter = quarters == quarter
                    yield pair_keys | {
                        "quarter": np.full(len(x), quarter),
                        "observations": (~np.isnan(x[:, in_quarter])).sum(axis=1),
                        "pearson": row_pearson(x[:, in_quarter], y[:, in_quarter]),
                    }

    key_type = column_type_ddl(series, "key")
    schema = f"first {key_type}, second {key_type}, quarter date, observations bigint, pearson double"
    return compare_within(series, visit_tile, schema, block_size=block_size).where(
        "observations > 0"
    )


def _top_k_per_row(score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of each row's top `count` integer-valued scores, breaking ties by lowest column index."""
    num_columns = score.shape[1]
    sort_key = np.nan_to_num(np.arange(num_columns) - score * num_columns, nan=np.inf)
    kth = min(count, num_columns) - 1
    return np.nonzero(
        (sort_key <= np.partition(sort_key, kth, axis=1)[:, [kth]])
        & np.isfinite(sort_key)
    )


def _merge_top_k(
    partials: Sequence[Sequence[np.ndarray]], count: int
) -> list[np.ndarray]:
    """Merge partial results with columns (query, match, score, ...), keeping the top `count` rows per query series."""
    query, match, score, *_ = columns = list(map(np.concatenate, zip(*partials)))
    order = np.lexsort((match, -score, query))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query[order], query[order]) < count
    ]
    return [column[top_k] for column in columns]


def find_best_matches(
    series: DataFrame,
    count: int,
    min_observations: int,
    candidates: DataFrame | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """Return the top `count` matches for each `key` by Pearson correlation, breaking ties by smallest `match`.

    Searches `candidates` if given, otherwise the other series. Each tile keeps and emits only its local top matches.
    """
    is_self_join = candidates is None

    def visit_tile(tile: Tile) -> Iterator[dict]:
        partials = []
        for batch in tile.patches():
            observations, pearson = batch.pearson()
            score = np.where(
                observations >= min_observations,
                np.rint(pearson * 10**TIE_DECIMALS),
                np.nan,
            )
            metrics = (score, observations, pearson)
            rows, columns = _top_k_per_row(score, count)
            partials.append(
                (
                    batch.left[rows],
                    batch.right[columns],
                    *(m[rows, columns] for m in metrics),
                )
            )
            if is_self_join:
                columns, rows = _top_k_per_row(score.T, count)
                partials.append(
                    (
                        batch.right[columns],
                        batch.left[rows],
                        *(m[rows, columns] for m in metrics),
                    )
                )
            if (
                sum(len(query) for query, *_ in partials)
                > 2 * count * tile.series.num_rows
            ):
                partials = [_merge_top_k(partials, count)]
        if partials:
            query, match, score, observations, pearson = _merge_top_k(partials, count)
            keys = {"key": tile.take("key", query), "match": tile.take("key", match)}
            yield keys | {
                "score": score,
                "observations": observations,
                "pearson": pearson,
            }

    key_type = column_type_ddl(series, "key")
    schema = f"key {key_type}, match {key_type}, score double, observations bigint, pearson double"
    if is_self_join:
        tile_matches = compare_within(series, visit_tile, schema, block_size=block_size)
    else:
        tile_matches = compare_between(
            series, candidates, visit_tile, schema, block_size
        )
    position = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("score"), "match")
    )
    ranked = tile_matches.select(
        "key", position.alias("position"), "match", "observations", "pearson"
    )
    return ranked.where(F.col("position") <= count)
