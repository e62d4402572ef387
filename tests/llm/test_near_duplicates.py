import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundmill.llm import frames
from fundmill.llm import near_duplicates as grouping
from fundmill.llm.crowds import find_link_candidates
from fundmill.llm.minhash import MinHash
from fundmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fundmill.llm.queries import near_duplicates
from fundmill.llm.stars import large_star, connected_components
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    sample_rows,
    table,
)
from tests.plans import physical_plan


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {vertex: {vertex} for edge in edges for vertex in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {vertex: min(component) for vertex, component in components.items()}


def reference_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {}
    shingle_index = defaultdict(list)
    edges = []
    for doc_id, words in (
        (doc_id, tuple((text or "").encode().lower().split())) for doc_id, text in rows
    ):
        shingle_sets[doc_id] = {
            words[start : start + 5] for start in range(max(len(words) - 4, 1)) if words
        }
        overlaps = Counter(
            other_id
            for shingle in shingle_sets[doc_id]
            for other_id in shingle_index[shingle]
        ).items()
        edges += [
            (doc_id, other_id)
            for other_id, n in overlaps
            if 100 * n
            >= 75 * (len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - n)
        ]
        for shingle in shingle_sets[doc_id]:
            shingle_index[shingle].append(doc_id)
    roots = reference_components(edges)
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets.items()
    ]


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_sample_matches_all_pairs_reference(spark, sample_folder):
    expected = reference_groups(sample_rows(sample_folder, "documents"))
    assert not all(row[-1] for row in expected)
    assert_same_rows(near_duplicates(spark, sample_folder), expected)


@pytest.mark.parametrize(
    "block_shingles, broadcast_rows", [(1_000_000, 1_000_000), (12_000, 0)]
)
def test_dense_clusters_near_similarity_threshold_match_reference(
    spark, monkeypatch, block_shingles, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = str(rng.random())
        return " ".join(words)

    cluster = [
        replace_random_words(generate_text(7, 120), rng.randint(1, 5))
        for _ in range(200)
    ]
    paired_texts = [
        f"{generate_text(8, 84)} {generate_text(100 + pair_id, 12)} {generate_text(rng.random(), 15)}"
        for pair_id in 2 * list(range(60))
    ]
    chain = [numbered_words(start, start + 74) for start in range(0, 300, 10)]
    texts = [
        *cluster,
        *(replace_random_words(text, 3) for text in cluster[:50]),
        *paired_texts,
        *chain,
        *[generate_text(9, 50)] * 200,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), block_shingles=block_shingles),
        reference_groups(rows),
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_links_in_tiles = grouping._links_in_tiles
    tile_row_counts = []

    def spy_links_in_tiles(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links_in_tiles(tiles_df, *args)

    monkeypatch.setattr(grouping, "_links_in_tiles", spy_links_in_tiles)
    rows = [
        (doc_id, f"{numbered_words(0, 104)} {generate_text(doc_id, 40 - doc_id % 31)}")
        for doc_id in range(400)
    ]
    expected = reference_groups(rows)
    assert 100 < sum(is_canonical for _, _, _, is_canonical in expected) < 300
    assert_same_rows(near_duplicate_groups(documents(spark, rows)), expected)
    assert sum(tile_row_counts) < len(rows)


def test_candidate_pruning_keeps_both_endpoints_of_cross_component_edges(spark):
    rng, shingle_sets = random.Random(2), {}
    for doc_id in range(600):
        shared_shingles = rng.sample(
            range(100 * (doc_id // 6), 100 * (doc_id // 6) + 12), rng.randint(8, 12)
        )
        shingle_sets[doc_id] = {
            *shared_shingles,
            *(rng.getrandbits(64) for _ in range(rng.randint(0, 3))),
        }
    rows = [
        (
            doc_id,
            doc_id // 2,
            len(shingles),
            np.array(sorted(shingles), "<u8").tobytes(),
        )
        for doc_id, shingles in shingle_sets.items()
    ]
    shingles_df = table(
        spark,
        rows,
        "doc_id bigint, component bigint, n_shingles bigint, shingles binary",
    )
    cross_component_pairs = (
        (a, b) for a, b in combinations(shingle_sets, 2) if a // 2 != b // 2
    )
    endpoints = {
        doc_id
        for a, b in cross_component_pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
        for doc_id in (a, b)
    }
    candidate_ids = {
        row.doc_id for row in find_link_candidates(shingles_df, MinHash()).collect()
    }
    assert endpoints and endpoints <= candidate_ids < shingle_sets.keys()


def test_edge_case_rows_and_exact_similarity_threshold(spark):
    extra_rows = [
        (20, "ONE\n"),
        (21, "É a"),
        (22, "é a"),
        (23, generate_text(1, 140_000)),
        (24, generate_text(2, 40)),
    ]
    extra_rows += [
        (30, numbered_words(0, 8)),
        (31, numbered_words(0, 7)),
        (32, numbered_words(100, 204)),
        (33, numbered_words(100, 178)),
    ]
    max_text_by_id = dict(
        sorted(
            (row for row in EDGE_CASE_DOCUMENTS + extra_rows if row[0]),
            key=lambda row: row[1] or "",
        )
    )
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS + extra_rows)
    expected = reference_groups(list(max_text_by_id.items()))
    assert {doc_id for doc_id, _, _, is_canonical in expected if not is_canonical} == {
        20,
        24,
        31,
        2**62,
    }
    assert_same_rows(near_duplicate_groups(docs_df), expected)
    deduplicated_rows = [
        (doc_id, max_text_by_id[doc_id])
        for doc_id, _, _, is_canonical in expected
        if is_canonical
    ] + EDGE_CASE_DOCUMENTS[-2:]
    assert_same_rows(drop_near_duplicates(docs_df), documents(spark, deduplicated_rows))


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_small_arrow_batches_limits_batch_size_for_wide_rows(spark):
    @F.arrow_udf("bigint")
    def batch_bytes(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values))

    row_bytes = 2**18
    wide_df = spark.range(100, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), row_bytes, "x").alias("wide")
    )

    def get_max_batch_bytes() -> int:
        return wide_df.agg(F.max(batch_bytes("wide"))).first()[0]

    with frames.small_arrow_batches(spark):
        assert get_max_batch_bytes() <= frames.SMALL_BATCH_BYTES + 2 * row_bytes
    assert get_max_batch_bytes() >= 100 * row_bytes


def test_with_setting_restores_session_config_on_exception(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(InterruptedError), frames.with_setting(spark, conf_key, "97"):
        assert spark.conf.get(conf_key) == "97"
        raise InterruptedError
    assert spark.conf.get(conf_key) == original_value


def test_minhash_statistics_at_threshold_match_theoretical_values():
    minhash = MinHash()
    texts = [
        numbered_words(start + shift, start + shift + 74)
        for start in range(0, 200_000, 100)
        for shift in (0, 10)
    ]
    sketches = minhash.sketch(pa.array(texts))
    profiles = minhash.profile(pa.array(texts))
    signatures = np.array(
        [list(signature) for signature in profiles.field("signature").to_pylist()]
    )
    buckets = np.array(sketches.field("buckets").to_pylist())
    agreement, collisions = (
        (values[::2] == values[1::2]).sum(axis=1) for values in (signatures, buckets)
    )
    assert agreement.mean() == pytest.approx(0.75 * minhash.minima, rel=0.01)
    assert agreement.var() == pytest.approx(0.75 * 0.25 * minhash.minima, rel=0.15)
    assert collisions.mean() == pytest.approx(0.75**5 * minhash.bands, rel=0.03)
    assert agreement.min() >= minhash.min_agreement and collisions.min() > 0


def test_connected_components_of_chain_and_star_graphs(spark):
    vertices = random.Random(1).sample(range(-500, 500), 900)
    pairs = [
        *zip(vertices[:100], vertices[1:100]),
        *((vertices[100], leaf) for leaf in vertices[101:]),
    ]
    edges_df = table(
        spark, [(max(pair), min(pair)) for pair in pairs * 2], "high bigint, low bigint"
    )
    assert_same_rows(
        connected_components(edges_df),
        [item for item in reference_components(pairs).items() if item[0] != item[1]],
    )


def test_large_star_uses_skew_join_for_high_degree_vertex(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    result_df = large_star(
        spark.range(1, 50_000, numPartitions=8).selectExpr(
            "id AS high", "id DIV 49000 AS low"
        )
    )
    result_df.collect()
    assert "skew=true" in physical_plan(result_df)
