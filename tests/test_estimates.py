"""Tests that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fundmill.operators import hashed_search, tiles
from fundmill.operators.correlation import linked_pairs
from fundmill.operators.hashed_search import approx_linked_pairs, with_hash_buckets
from fundmill.operators.overlaps import (
    BOTH_ENDS,
    NO_STEPS,
    Overlaps,
    span_boundary_mask,
    max_supported_steps,
    is_sparse,
    compute_shared_windows,
    build_fallback_groups,
)
from fundmill.plans.similarity import index_series
from fundmill.plans.trading import traded_fund_counts
from fundmill.queries import sql
from fundmill.queries.trading import approx_premium_quantiles, approx_traded_funds
from fundmill.workspace import stage
from tests.comparison import arrow_rows, assert_same_rows, collect_rows, run_sql
from tests.series import packed, generate_random_walks


@pytest.fixture(params=["large", "hostile"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def assert_high_recall_no_false_positives(actual, series):
    expected, actual = collect_rows(
        linked_pairs(series, min_observations=20)
    ), collect_rows(actual)
    pairs = {row[:2] for row in actual}
    assert_same_rows(actual, [row for row in expected if row[:2] in pairs])
    assert len(actual) >= 0.95 * len(expected) > 0


def test_hashed_search_finds_near_threshold_pairs_with_uneven_histories(spark):
    closes = generate_random_walks(
        families=600, members=2, days=240, noise=0.33, gaps=0.03, market=0.7
    )
    closes[::5, :110] = closes[1::7, 170:] = closes[::31, :200] = closes[::37, 1::2] = (
        np.nan
    )
    series = packed(spark, closes)
    assert_high_recall_no_false_positives(approx_linked_pairs(series), series)


def test_hashed_search_finds_pairs_with_gaps_at_high_bucket_count(spark, monkeypatch):
    monkeypatch.setattr(hashed_search, "MIN_DIRECTIONS", 4_096)
    series = packed(
        spark,
        generate_random_walks(families=200, members=2, days=280, noise=0.27, gaps=0.2),
    )
    assert_high_recall_no_false_positives(approx_linked_pairs(series), series)


@pytest.mark.parametrize("overlap", [21, 30, 60])
def test_hashed_search_finds_pairs_with_short_overlap(spark, overlap):
    closes = generate_random_walks(families=150, members=2, days=280, noise=0.2, gaps=0)
    for pair in range(150):
        start = 30 + 13 * (pair % 12)
        closes[2 * pair, start + overlap :] = closes[2 * pair + 1, :start] = np.nan
    series = packed(spark, closes)
    assert_high_recall_no_false_positives(approx_linked_pairs(series), series)


def test_hashed_search_finds_pairs_with_low_coverage_dates_and_long_gaps(spark):
    background_closes = generate_random_walks(
        families=400, members=1, days=280, noise=3, gaps=0
    )
    background_closes[:, :60] = background_closes[:, ::7] = np.nan
    closes = generate_random_walks(families=30, members=2, days=280, noise=0.15, gaps=0)
    closes[:20, 60:] = closes[20:40, np.arange(280) % 7 > 0] = closes[
        40::2, 150:279
    ] = closes[41::2, :120] = np.nan
    series = packed(spark, np.vstack([closes, background_closes]))
    assert_high_recall_no_false_positives(approx_linked_pairs(series), series)


@pytest.mark.parametrize("spacing", [7, 10, 13])
def test_hashed_search_matches_daily_series_with_sparse_series(spark, spacing):
    closes = generate_random_walks(families=100, members=2, days=280, noise=0.2, gaps=0)
    for pair in range(100):
        closes[2 * pair + pair % 2, (np.arange(280) + pair) % spacing > 0] = np.nan
    series = packed(spark, closes)
    assert_high_recall_no_false_positives(approx_linked_pairs(series), series)


@pytest.mark.parametrize(
    ("days", "gaps", "spacing"),
    [(280, 0.4, 1), (2_500, 0.4, 1), (1_000, 0.7, 1), (280, 0, 5), (1_000, 0.05, 21)],
)
def test_hashed_search_finds_sparse_series_at_high_bucket_count(
    spark, monkeypatch, days, gaps, spacing
):
    # Use the number of hash directions that about 15,000 series would get.
    monkeypatch.setattr(hashed_search, "MIN_DIRECTIONS", 1_024)
    closes = generate_random_walks(
        families=200, members=2, days=days, noise=0.27, gaps=gaps
    )
    for pair in range(200):
        closes[2 * pair + pair % 2, (np.arange(days) + pair) % spacing > 0] = np.nan
    series = packed(spark, closes)
    assert_high_recall_no_false_positives(approx_linked_pairs(series), series)


def test_hashed_search_has_full_recall_when_sparse_series_has_few_quotes_in_overlap(
    spark,
):
    closes = generate_random_walks(families=120, members=2, days=600, noise=0.3, gaps=0)
    closes[::2, np.arange(600) % 5 > 0] = np.nan
    # Cover every combination of the sparse or daily series defining the start and end of the overlap.
    for pair in range(120):
        start = 40 + 3 * pair
        closes[2 * pair + pair % 2, :start] = closes[
            2 * pair + pair // 2 % 2, start + 115 :
        ] = np.nan
    series = packed(spark, closes)
    expected = collect_rows(linked_pairs(series, min_observations=20))
    assert len(expected) > 20
    assert_same_rows(collect_rows(approx_linked_pairs(series)), expected)


def test_max_supported_steps_depends_on_quote_frequency():
    closes = np.where(
        np.arange(513) % np.array([[1], [3], [5], [11], [31], [600]]) == 0, 1.0, np.nan
    )
    assert max_supported_steps(closes).tolist() == [64, 64, 32, 16, NO_STEPS, NO_STEPS]


@pytest.mark.parametrize("days", [280, 2_500])
def test_exact_comparisons_scale_linearly_with_number_of_long_sparse_series(
    spark, days
):
    def count_exact_comparisons(num_series):
        closes = generate_random_walks(
            num_series, members=1, days=days, noise=0, gaps=0.4
        )
        closes[:3, 60:] = closes[3:5, :-50] = np.nan
        series = stage(packed(spark, closes))
        fallback_df, candidates_df = build_fallback_groups(
            stage(Overlaps.of(series, min_observations=20).members(series))
        )
        return fallback_df.join(candidates_df, "meeting").count()

    # Only pairs involving one of the five short series fall back to exact comparison, each in both directions and in at most a few windows.
    assert all(
        0 < count_exact_comparisons(num_series) < 15 * num_series
        for num_series in (300, 1_200)
    )


def test_is_sparse_detects_sparse_segment_but_ignores_random_gaps_and_single_long_gap():
    closes = generate_random_walks(families=3, members=1, days=400, noise=0, gaps=0.15)
    closes[1, 100:200] = closes[
        2, (np.arange(400) > 200) & (np.arange(400) % 7 > 0)
    ] = np.nan
    assert [is_sparse(row, 20) for row in closes] == [False, False, True]


@pytest.mark.parametrize("gaps", [0, 0.15])
def test_hashed_search_candidate_fraction_decreases_with_series_count(spark, gaps):
    def candidate_fraction(num_series):
        series = packed(
            spark,
            generate_random_walks(num_series, members=1, days=90, noise=0, gaps=gaps),
        )
        bucketed_df = with_hash_buckets(
            series, Overlaps.of(series, min_observations=20), coarse_steps={}
        )
        bucket_sizes = (
            bucketed_df.selectExpr("explode(cells) AS cell").groupBy("cell").count()
        )
        return (
            bucket_sizes.selectExpr("sum(count * (count - 1))").first()[0]
            / num_series**2
        )

    # Both sizes exceed the threshold above which the number of hash directions scales with the series count.
    # Leading and trailing gaps misalign the spans, which adds a few windows.
    assert candidate_fraction(12_000) < (
        0.45 * candidate_fraction(3_000)
        if gaps
        else min(0.3 * candidate_fraction(3_000), 0.11)
    )


def test_few_short_series_do_not_multiply_bucket_fanout_of_long_series(
    spark, monkeypatch
):
    row_counts, original_visit = [], tiles._visit
    monkeypatch.setattr(
        tiles,
        "_visit",
        lambda tiled_df, *args: row_counts.append(tiled_df.count())
        or original_visit(tiled_df, *args),
    )

    def count_tiled_rows(num_short_series):
        closes = generate_random_walks(
            families=1_500, members=1, days=200, noise=0, gaps=0
        )
        for i in range(num_short_series):
            closes[i, : 16 * i] = closes[i, 16 * i + 41 :] = np.nan
        row_counts.clear()
        approx_linked_pairs(packed(spark, closes))
        return sum(row_counts)

    # Each short series adds a window that includes every long series.
    assert count_tiled_rows(10) < 2 * count_tiled_rows(0)


def test_span_pair_boundary_masks_cover_both_ends_of_shared_window(spark):
    left_spans, right_spans = np.sort(
        np.random.default_rng(0).integers(600, size=(2, 50_000, 2))
    )
    windows = compute_shared_windows(left_spans, right_spans)
    pairs = np.flatnonzero(windows.any(axis=1))
    list_columns = {
        "window": np.vstack([windows[pairs]] * 2),
        "span": np.vstack([left_spans[pairs], right_spans[pairs]]),
    }
    members = pa.table(
        {
            "pair": np.tile(pairs, 2),
            **{name: tiles.to_list_array(rows) for name, rows in list_columns.items()},
        }
    )
    masks_df = (
        spark.createDataFrame(members)
        .withColumn("ends", span_boundary_mask())
        .groupBy("pair")
        .agg({"ends": "bit_or"})
    )
    assert collect_rows(masks_df.drop("pair").distinct()) == [(BOTH_ENDS,)]


def test_premium_quantile_rank_error_is_within_half_a_percent(spark, folder):
    statement = f"""
        SELECT date_trunc('month', dt)::DATE, list_sort(list((close - netvalue) / netvalue)) FROM {sql.VENDOR_BARS}
        WHERE {sql.positive("close")} AND {sql.positive("netvalue")} GROUP BY 1"""
    premiums = dict(arrow_rows(run_sql(statement, folder)))
    actual = collect_rows(approx_premium_quantiles(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (month, len(values)) for month, values in premiums.items()
    )
    for month, count, *estimates in actual:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert premiums[month][low - 1] <= estimate <= premiums[month][high - 1]


def test_traded_fund_counts_are_within_tolerance_and_row_counts_are_exact(
    spark, folder
):
    statement = f"""
        SELECT period, count(*), count(DISTINCT code)
        FROM (SELECT code, unnest([strftime(dt, '%Y-%m'), strftime(dt, '%Y'), 'all']) AS period
              FROM {sql.VENDOR_ROWS} WHERE {sql.positive("volume")})
        GROUP BY 1 ORDER BY 1"""
    expected = [
        (*exact, pytest.approx(funds, rel=0.05))
        for *exact, funds in arrow_rows(run_sql(statement, folder))
    ]
    assert sorted(collect_rows(approx_traded_funds(spark, folder))) == expected


def test_traded_fund_counts_are_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "lpad(id DIV 2, 6, '0') AS code", "DATE'2025-02-21' AS dt", "1D AS volume"
    )
    assert [row.funds for row in traded_fund_counts(df).collect()] == [
        pytest.approx(300_000, rel=0.03)
    ] * 3
