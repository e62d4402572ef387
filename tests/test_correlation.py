"""Test the tiled correlation searches against a brute-force pairwise reference implementation."""

import itertools
import statistics
import tracemalloc
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from fundmill.operators import correlation, listed_pairs, patches, tiles
from fundmill.operators.components import connected_components
from fundmill.operators.patches import PairBatch
from fundmill.plans import similarity
from tests.comparison import arrow_rows, assert_same_rows, collect_rows
from tests.series import packed, generate_random_walks
from tests.tables import create_landed_df

# B has missing values, C is constant, D is too short, and E and F have only a single price jump in common.
CLOSES = {
    "A": [100, 102, 101, 104, 103, 107, 106, 110],
    "B": [200, 204, None, 208, 206, None, 212, 220],
    "C": [50] * 8,
    "D": [None] * 7 + [10],
    "E": [100, 101, 100, 102, 100, 200, 202, 200],
    "F": [100, 99, 100, 98, 100, 200, 198, 200],
}


def reference_correlations(
    a: np.ndarray, b: np.ndarray
) -> tuple[int, float | None, float | None]:
    aligned_closes = [
        (x, y) for x, y in zip(a.tolist(), b.tolist()) if not np.isnan(x + y)
    ]
    returns = [
        ((x - x0) / x0, (y - y0) / y0)
        for (x0, y0), (x, y) in itertools.pairwise(aligned_closes)
        if x0 and y0
    ]
    x, y = ([pair[side] for pair in returns] for side in (0, 1))
    if len(set(x)) < 2 or len(set(y)) < 2:
        return len(returns), None, None
    return (
        len(returns),
        statistics.correlation(x, y),
        statistics.correlation(x, y, method="ranked"),
    )


@pytest.fixture(scope="module")
def walks():
    return generate_random_walks(families=5, members=8, days=50, noise=0.25, gaps=0.15)


@pytest.fixture(scope="module")
def table(walks):
    pairs = itertools.combinations(range(len(walks)), 2)
    return [(a, b, *reference_correlations(walks[a], walks[b])) for a, b in pairs]


def filter_correlated_pairs(rows, threshold=0.91):
    return [row for row in rows if row[3] is not None and min(row[3:]) > threshold]


def test_known_closes_produce_expected_pairs_groups_and_unrelated_indices(spark):
    rows = [
        {"index_code": code, "dt": date(2025, 1, 1) + timedelta(day), "close": close}
        for code, closes in CLOSES.items()
        for day, close in enumerate(closes)
    ]
    quotes_df = create_landed_df(spark, "index_quotes", rows)
    series_df = similarity.index_series(quotes_df)
    actual = {
        first + second: stats
        for first, second, *stats in collect_rows(
            correlation.all_correlations(series_df)
        )
    }
    assert actual["AB"] == pytest.approx([5, 1, 1])
    assert actual["AC"] == [7, None, None]
    assert "AD" not in actual
    assert actual["AE"] == pytest.approx([7, 0.492045, 0.654654], abs=1e-6)
    assert actual["EF"] == pytest.approx([7, 0.997203, -0.222222], abs=1e-6)
    assert_same_rows(
        similarity.related_groups(quotes_df), [("A", "A", 2), ("B", "A", 2)]
    )
    assert collect_rows(
        similarity.unrelated_indices(quotes_df, correlation.linked_pairs(series_df))
    ) == list(enumerate("CDEF", 1))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.integers(2, 14).flatmap(
        lambda days: arrays(
            float,
            (7, days),
            elements=st.sampled_from([np.nan, np.nan, 0, -1, 1, 2, 4, 8, 3]),
            fill=st.nothing(),
        )
    )
)
def test_pair_batch_matches_reference_with_gaps_zeros_and_ties(closes):
    left, right = np.arange(4), np.arange(4, 7)
    pair_batch = PairBatch(
        left, right, np.arange(closes.shape[1]), closes[left], closes[right]
    )
    expected = np.array(
        [reference_correlations(closes[a], closes[b]) for a in left for b in right],
        float,
    ).T
    with np.errstate(all="ignore"):
        np.testing.assert_allclose(
            pair_batch.coefficients(*np.nonzero(pair_batch.pairs)), expected, atol=1e-12
        )
        np.testing.assert_allclose(
            np.reshape(pair_batch.pearson(), (2, -1)), expected[:2], atol=1e-12
        )
        np.testing.assert_allclose(pair_batch.table(), expected, atol=1e-12)


def test_all_correlations_avoids_per_pair_ranking(spark, monkeypatch, walks, table):
    def fail_if_called(returns):
        raise AssertionError("A series was sorted anew for a single calendar.")

    monkeypatch.setattr(patches, "centred_ranks", fail_if_called)
    assert_same_rows(correlation.all_correlations(packed(spark, walks)), table)


@pytest.mark.parametrize("days", [64, 65, 300, 16_384, 16_385])
def test_correlation_table_matches_pairwise_results_for_long_and_extreme_series(
    monkeypatch, days
):
    monkeypatch.setattr(patches, "TABLE_CELLS", 50 * days)
    closes = generate_random_walks(
        families=4, members=4, days=days, noise=0.5, gaps=0.1
    )
    # Cover all-zero, nearly constant and mostly tied returns, plus series with one infinite, huge or missing return.
    closes[0], closes[1], closes[2] = (
        5,
        1.0001 ** np.arange(days),
        1 + np.arange(days) % 3,
    )
    closes[3, 10:12], closes[4, 20:22], closes[5, 30] = (
        (1e-300, 1e300),
        (1e-100, 1e100),
        0,
    )
    series_ids = np.arange(len(closes))
    pair_batch = PairBatch(series_ids, series_ids, np.arange(days), closes, closes)
    with np.errstate(all="ignore"):
        np.testing.assert_allclose(
            pair_batch.table(),
            pair_batch.coefficients(*np.nonzero(pair_batch.pairs)),
            rtol=0,
            atol=1e-12,
        )


def test_pearson_prefilter_is_accurate_for_nearly_constant_returns():
    closes = np.cumprod(
        1.0001 + np.random.default_rng(0).normal(0, 1e-12, (2, 200)), axis=1
    )
    with np.errstate(all="ignore"):
        _, pearson = PairBatch(
            np.array([0]), np.array([1]), np.arange(200), closes[:1], closes[1:]
        ).pearson()
    assert pearson[0, 0] == pytest.approx(reference_correlations(*closes)[1], abs=1e-12)


@pytest.mark.parametrize("block_size", [None, 9])
def test_results_are_independent_of_block_size(
    spark, monkeypatch, walks, table, block_size
):
    monkeypatch.setattr(tiles, "PATCH_SERIES", 7)
    series_df = packed(spark, walks)
    assert 20 < len(filter_correlated_pairs(table)) < 140
    assert_same_rows(correlation.all_correlations(series_df, block_size), table)
    assert_same_rows(
        correlation.linked_pairs(series_df, block_size=block_size),
        filter_correlated_pairs(table),
    )


def test_skewed_group_is_tiled_and_pairs_stay_within_groups(spark, walks, table):
    series_df = packed(spark, walks).withColumn(
        "family", F.greatest(F.expr("key DIV 5"), F.lit(5))
    )
    expected = [
        (*row, max(row[0] // 5, 5))
        for row in filter_correlated_pairs(table)
        if max(row[0] // 5, 5) == max(row[1] // 5, 5)
    ]
    assert_same_rows(
        correlation.linked_pairs(series_df, by=["family"], block_size=8), expected
    )


def compute_single_tile_links(closes, threshold=0.91):
    days = [np.flatnonzero(~np.isnan(series)) for series in closes]
    list_columns = {
        "days": days,
        "values": [series[valid_days] for series, valid_days in zip(closes, days)],
    }
    tile = tiles.Tile(
        pa.table(
            {"key": range(len(closes)), "side": ["both"] * len(closes), **list_columns}
        )
    )
    with np.errstate(all="ignore"):
        return [
            row
            for links in correlation.make_link_visitor(threshold, 2)(tile)
            for row in arrow_rows(pa.table(links))
        ]


@pytest.mark.parametrize("members", [50, 200])
def test_sort_count_scales_linearly_with_series_count(monkeypatch, members):
    sorted_series_counts = []
    original_argsort = np.argsort

    def argsort_spy(values, **kwargs):
        sorted_series_counts.append(len(np.atleast_2d(values)))
        return original_argsort(values, **kwargs)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    links = compute_single_tile_links(
        generate_random_walks(
            families=1, members=members, days=100, noise=0.05, gaps=0.1
        )
    )
    assert (
        len(links) == members * (members - 1) // 2
        and sum(sorted_series_counts) <= 2 * members
    )


def test_dense_cluster_links_match_pairwise_results_at_threshold_boundary():
    closes = generate_random_walks(
        families=1, members=60, days=12, noise=0.3, gaps=0.25
    )
    series_ids = np.arange(len(closes))
    pair_batch = PairBatch(series_ids, series_ids, np.arange(12), closes, closes)
    pairs = np.nonzero(pair_batch.pairs)
    with np.errstate(all="ignore"):
        pairwise_stats = pair_batch.coefficients(*pairs)
    assert (
        np.isclose(pairwise_stats.spearman, 0.8) & (pairwise_stats.pearson > 0.8)
    ).any()
    pairwise_rows = zip(*(column.tolist() for column in (*pairs, *pairwise_stats)))
    assert_same_rows(
        compute_single_tile_links(closes, 0.8),
        filter_correlated_pairs(pairwise_rows, 0.8),
    )


def test_verifies_only_deduplicated_candidate_pairs_in_either_order(
    spark, monkeypatch, walks, table
):
    monkeypatch.setattr(listed_pairs, "PATCH_SERIES", 3)
    candidate_rows = [row for i, row in enumerate(table) if i % 3]
    pairs = [(a, b) if (a + b) % 2 else (b, a) for a, b, *_ in candidate_rows]
    candidates_df = spark.createDataFrame(pairs * 2, "key bigint, partner bigint")
    expected = [row for row in filter_correlated_pairs(candidate_rows) if row[2] >= 35]
    assert 0 < len(expected) < len(filter_correlated_pairs(candidate_rows))
    assert_same_rows(
        listed_pairs.filter_linked_pairs(packed(spark, walks), candidates_df, 0.91, 35),
        expected,
    )


def test_compare_between_visits_each_pair_once_within_each_group(spark, walks):
    def emit_pairs(tile):
        for left, right in tile.strip_pairs():
            yield {
                "a": tile.take("key", np.repeat(left, len(right))),
                "b": tile.take("key", np.tile(right, len(left))),
            }

    # One group holds most series and so spans many tiles; the group of series 3 appears on only one side.
    groups = [0, 0, 0, 1] + [2] * (len(walks) - 4)
    series_df = packed(spark, walks).withColumn(
        "group", F.lit(groups)[F.col("key").cast("int")]
    )
    side_dfs = series_df.where("key % 2 = 0"), series_df.where("key % 2 = 1")
    visited_df = tiles.compare_between(
        *side_dfs, emit_pairs, "a bigint, b bigint", block_size=4, by=["group"]
    )
    pairs = itertools.product(
        *(
            [key for (key,) in collect_rows(side_df.select("key"))]
            for side_df in side_dfs
        )
    )
    assert_same_rows(
        collect_rows(visited_df), [(a, b) for a, b in pairs if groups[a] == groups[b]]
    )


def test_spanning_links_preserve_connected_components(spark, walks, table):
    thresholds = [0.5, 0.91, 0.95]
    links = [
        (threshold, *row[:2])
        for threshold in thresholds
        for row in filter_correlated_pairs(table, threshold)
    ]
    assert_same_rows(
        connected_components(
            correlation.find_spanning_links(packed(spark, walks), thresholds, 9),
            ["threshold"],
        ),
        connected_components(
            spark.createDataFrame(links, "threshold double, first long, second long"),
            ["threshold"],
        ),
    )


def test_adjacency_lists_contain_every_link_in_both_directions(spark, walks, table):
    links_df = spark.createDataFrame(
        [row[:2] for row in filter_correlated_pairs(table)], "first long, second long"
    )
    adjacency_df = correlation.build_adjacency_lists(packed(spark, walks), block_size=9)
    assert_same_rows(
        adjacency_df.select("vertex", F.explode("neighbours")),
        links_df.union(links_df.select("second", "first")),
    )
    root_components_df = connected_components(
        adjacency_df.selectExpr("vertex AS first", "root AS second")
    )
    assert_same_rows(root_components_df, connected_components(links_df))


def test_near_duplicate_series_produce_few_spanning_edges(spark):
    series_df = packed(
        spark,
        generate_random_walks(families=1, members=1500, days=40, noise=0.01, gaps=0.02),
    )
    edges_df = correlation.find_spanning_links(series_df, [0.91], block_size=500)
    assert edges_df.count() < 3 * 1500
    assert collect_rows(connected_components(edges_df).groupBy("group_id").count()) == [
        (0, 1500)
    ]


def test_best_matches_are_merged_across_tiles(spark, walks, table):
    def get_expected_matches(keys, candidate_keys, k):
        pearson = {
            pair: row[2:4]
            for row in table
            for pair in (row[:2], row[1::-1])
            if row[2] >= 35
        }
        for key in keys:
            ranked = sorted(
                (-pearson[key, other][1], other)
                for other in candidate_keys
                if (key, other) in pearson
            )
            yield from (
                (key, rank, other, *pearson[key, other])
                for rank, (_, other) in enumerate(ranked[:k], 1)
            )

    series_df = packed(spark, walks)
    assert_same_rows(
        correlation.find_best_matches(series_df, 3, 35, block_size=9),
        get_expected_matches(range(40), range(40), 3),
    )
    cross_matches_df = correlation.find_best_matches(
        series_df.where("key < 12"), 2, 35, series_df.where("key >= 12"), block_size=5
    )
    assert_same_rows(
        cross_matches_df, get_expected_matches(range(12), range(12, 40), 2)
    )


def test_best_matches_memory_is_bounded_for_tile_with_many_pair_batches(
    spark, monkeypatch
):
    visitors = []
    original_compare_within = correlation.compare_within

    def capture_visitor(series, visitor, *args, **kwargs):
        visitors.append(visitor)
        return original_compare_within(series, visitor, *args, **kwargs)

    monkeypatch.setattr(correlation, "compare_within", capture_visitor)
    monkeypatch.setattr(tiles, "PATCH_SERIES", 20)
    series_df = packed(
        spark, generate_random_walks(families=600, members=1, days=30, noise=0, gaps=0)
    )
    correlation.find_best_matches(series_df, 10, 20)
    tile = tiles.Tile(series_df.withColumn("side", F.lit("both")).toArrow())
    tracemalloc.start()
    try:
        (matches,) = visitors[0](tile)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(matches["key"]) == 6_000 and peak_bytes < 4 * 2**20


def test_tile_reads_closes_without_copying_arrow_batches():
    closes = generate_random_walks(families=500, members=1, days=400, noise=0, gaps=0)
    keys = np.random.default_rng(0).permutation(500)
    days = np.tile(np.arange(400), (500, 1))
    list_columns = {
        "days": tiles.to_list_array(days),
        "values": tiles.to_list_array(closes[keys]),
    }
    batches = pa.table(
        {"key": keys, "side": ["both"] * 500, **list_columns}
    ).to_batches(70)
    baseline_bytes = pa.total_allocated_bytes()
    tile = tiles.Tile(pa.Table.from_batches(batches))
    assert pa.total_allocated_bytes() - baseline_bytes < closes.nbytes / 10

    expected = np.corrcoef(np.diff(closes) / closes[:, :-1])
    actual = np.zeros((500, 500))
    for pair_batch in tile.patches():
        actual[np.ix_(pair_batch.left, pair_batch.right)] = np.nan_to_num(
            pair_batch.pearson()[1]
        )
    np.testing.assert_allclose(actual, np.triu(expected, 1), atol=1e-12)


def test_best_matches_break_ties_by_smallest_key(spark):
    scaled_closes = (
        generate_random_walks(families=1, members=30, days=30, noise=0, gaps=0)
        * np.arange(1, 31)[:, None]
    )
    matches_df = correlation.find_best_matches(
        packed(spark, scaled_closes), 1, 20, block_size=8
    ).select("key", "match")
    assert_same_rows(matches_df, [(key, int(key == 0)) for key in range(30)])
