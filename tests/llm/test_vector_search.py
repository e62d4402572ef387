import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from fundmill.llm.mtree import NO_SCORE, MTree
from fundmill.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from fundmill.llm.vector_search import build_index, quantise, search_top_k
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.plans import physical_plan


def reference_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    result = []
    for query_id, query_vector in vectors.items():
        scored = sorted(
            (-sum(map(math.prod, zip(query_vector, vector))), key)
            for key, vector in vectors.items()
            if key != query_id
        )
        result += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], 1)
        ]
    return [
        (*row, score if -(2**63) <= score < 2**63 else None) for *row, score in result
    ]


def embeddings(spark, rows):
    return quantise(
        with_conflicting_columns(
            table(spark, rows, "vec_id bigint, embedding array<double>")
        )
    )


def test_sample_matches_sql(spark, large_folder):
    assert_matches_sql(
        nearest_vectors(spark, large_folder), NEAREST_VECTORS_SQL, large_folder
    )


@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.integers(0, 28),
)
@settings(deadline=None)
def test_search_is_exact_for_deep_trees_with_many_ties(vectors, shift):
    matrix = np.array(vectors) << shift
    ids = np.arange(len(vectors))[::-1]
    top_k = MTree.bulk_load(ids, matrix, page_entries=3).search(
        ids, matrix, 4, skip_own_id=True
    )
    hit_indices = zip(*np.nonzero(top_k.scores != NO_SCORE))
    actual = [
        (ids[row], rank + 1, top_k.ids[row, rank], top_k.scores[row, rank])
        for row, rank in hit_indices
    ]
    assert actual == reference_top_k(dict(zip(ids.tolist(), matrix.tolist())), 4)


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    centres *= 1_000 / np.linalg.norm(centres, axis=1, keepdims=True)
    matrix = (np.repeat(centres, 200, axis=0) + rng.normal(0, 10, (8_000, 16))).astype(
        int
    )
    ids = np.arange(8_000)
    top_k = MTree.bulk_load(ids, matrix).search(
        ids[::80], matrix[::80], 10, skip_own_id=False
    )
    assert (top_k.scores == -np.sort(-matrix[::80] @ matrix.T)[:, :10]).all()
    assert top_k.products < 0.15 * 100 * 8_000


def test_handles_invalid_and_duplicate_vectors_across_shards_and_blocks(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).normal(size=(120, 3)).tolist())
    )
    valid_vectors |= {key: [0.5, -0.25, 2.0] for key in range(200, 260)} | {
        -1: [],
        -2: [9.0],
        -3: [-1e-9, 0.0, 1.0, 4.0],
    }
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (304, [1e308]),
        (None, [1.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_vectors.items(), *invalid_rows, (-2, [9.0]), (-2, [8.0])]
    )
    index = build_index(vectors_df, page_entries=4, shard_components=3_000)
    assert index.shards > 2
    expected = reference_top_k(
        {
            key: [math.floor(1024 * x) for x in vector]
            for key, vector in valid_vectors.items()
        },
        10,
    )
    assert_same_rows(
        search_top_k(index, vectors_df, 10, block_components=5_000), expected
    )


def test_large_norm_vector_ranks_first_with_exact_score(spark):
    vectors_df = embeddings(spark, [(0, [1.0, 0.0]), (1, [3e6, 0.0]), (2, [0.5, 0.5])])
    result_df = search_top_k(
        build_index(vectors_df), vectors_df.where("vec_id = 0"), 10
    )
    assert_same_rows(result_df, [(0, 1, 1, 3_145_728_000_000), (0, 2, 2, 524_288)])


@pytest.mark.parametrize("shard_components", [200, 2**20])
def test_dot_products_of_any_magnitude_are_ranked_exactly(spark, shard_components):
    rng = np.random.default_rng(2)
    raw_vectors = dict(
        enumerate(
            (
                rng.integers(-3, 4, (40, 3))
                * rng.choice([1, 1, 2e6, 1e17, 1e300], (40, 1))
            ).tolist()
        )
    )
    raw_vectors |= {40: [1e30, -1e30, 1.0], 41: [1e30, 1e30, 2.0], 42: [-1e30], 43: []}
    vectors_df = embeddings(spark, raw_vectors.items())
    expected = reference_top_k(
        {
            key: [math.floor(1024 * x) for x in vector]
            for key, vector in raw_vectors.items()
        },
        40,
    )
    assert_same_rows(
        search_top_k(
            build_index(vectors_df, shard_components=shard_components), vectors_df, 40
        ),
        expected,
    )


def test_tree_search_does_not_shuffle(spark, monkeypatch):
    vectors_df = embeddings(spark, [(key, [float(key)]) for key in range(100)])
    index = build_index(vectors_df)
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(physical_plan(writer._df))
        or original_write(writer, path),
    )
    search_top_k(index, vectors_df, 1, block_components=3_000)
    search_plans = [plan for plan in plans if "long_vectors" in plan]
    assert len(search_plans) == 3 and "Exchange" not in " ".join(search_plans)


def test_previous_results_prune_next_tree_search():
    rng = np.random.default_rng(0)
    ids = np.arange(2_000)
    near_vectors, far_vectors = (
        rng.integers(0, 100, (2_000, 8)) + offset for offset in (1_000, -1_000)
    )
    previous_top_k = MTree.bulk_load(ids, near_vectors).search(
        ids[:5], near_vectors[:5], 10, skip_own_id=False
    )
    top_k = MTree.bulk_load(ids + 2_000, far_vectors).search(
        ids[:5], near_vectors[:5], 10, False, previous_top_k
    )
    assert (
        top_k.ids == previous_top_k.ids
    ).all() and top_k.products - previous_top_k.products <= 5 * 64


def test_handles_few_candidates_and_empty_inputs(spark):
    pair_df = embeddings(spark, [(1, []), (2, [])])
    empty_df = embeddings(spark, [])
    assert_same_rows(
        search_top_k(build_index(pair_df), pair_df, 10), [(1, 1, 2, 0), (2, 1, 1, 0)]
    )
    assert search_top_k(build_index(empty_df), pair_df, 10).collect() == []
    assert search_top_k(build_index(pair_df), empty_df, 10).collect() == []
