import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fundmill.llm import bm25, frames, packing, retrieval
from fundmill.llm.bm25 import (
    K1,
    MAX_STEPS,
    B,
    CorpusStatistics,
    compute_corpus_statistics,
    compute_text_weights,
)
from fundmill.llm.packing import assemble_sequences, pack_by_retrieval
from fundmill.llm.queries import PACKING_TOKENIZER, retrieval_packing
from fundmill.llm.ragged import Ragged
from fundmill.llm.retrieval import DOCUMENT, Hits, Scorer, Shard
from fundmill.llm.tokens import tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, sample_rows


def pack(spark, rows, **options):
    return pack_by_retrieval(
        documents(spark, rows), tokenizer_path(PACKING_TOKENIZER), **options
    )


def encode_rows(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, np.array([*encoding.ids, 1], "<u4").tobytes())
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def sequence_lengths(segments: list) -> list[int]:
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


def test_packs_all_sample_tokens_without_padding(spark, sample_folder):
    ids_by_doc = dict(encode_rows(sample_rows(sample_folder, "documents")))
    segments = retrieval_packing(spark, sample_folder).collect()
    covered = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == covered[
            segment.doc_id
        ] and 4 * segment.doc_tokens == len(ids_by_doc[segment.doc_id])
        covered[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][4 * segment.start : 4 * covered[segment.doc_id]]
        )
    assert covered == {doc_id: len(ids) // 4 for doc_id, ids in ids_by_doc.items()}
    assert set(sorted(sequence_lengths(segments))[1:]) == {2048}


def assert_all_tokens_packed(segments: list, rows: list[tuple]) -> None:
    """Compare tokens by document ID, document length and position, since document IDs may not be unique."""

    def token_keys(
        doc_id: int | None, doc_length: int, start: int, ids: bytes
    ) -> list[tuple]:
        return [
            (doc_id, doc_length, *token)
            for token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    actual = (
        key
        for segment in segments
        for key in token_keys(
            segment.doc_id, segment.doc_tokens, segment.start, segment.ids
        )
    )
    expected = (
        key
        for doc_id, ids in encode_rows(rows)
        for key in token_keys(doc_id, len(ids) // 4, 0, ids)
    )
    assert Counter(actual) == Counter(expected)


def test_preserves_edge_case_tokens_across_shards(spark):
    rows = EDGE_CASE_DOCUMENTS + [(100 + i, generate_text(i, 3 * i)) for i in range(60)]
    segments = pack(spark, rows, window=100, shard_rows=8).collect()
    assert_all_tokens_packed(segments, rows)
    assert set(sorted(sequence_lengths(segments))[1:]) == {100}


def reference_bm25_scores(texts: list[str]) -> np.ndarray:
    """Compute quantized BM25 scores by brute force, with one row per seed document."""
    term_counts = [Counter(text.replace(".", "").split()) for text in texts]
    vocabulary = sorted(set().union(*term_counts))
    tf = np.array([[counts[word] for word in vocabulary] for counts in term_counts])
    doc_freqs = (tf > 0).sum(axis=0)
    doc_lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * doc_lengths / doc_lengths.mean()))
    )
    return (tf > 0) @ np.rint(weights * MAX_STEPS).T


def test_scores_match_bm25_with_global_corpus_statistics(spark):
    texts = [generate_text(i, 5 + i, vocabulary=30) for i in range(40)]
    statistics = compute_corpus_statistics(documents(spark, enumerate(texts)))
    doc_metadata = np.array([(doc_number, 0, 0) for doc_number in range(30)], DOCUMENT)
    shard = Shard.invert(
        doc_metadata, *compute_text_weights(pa.array(texts[:30]), statistics)
    ).without(np.arange(3))
    assert (
        Scorer(compute_text_weights(pa.array(texts), statistics)[0]).scores(shard).T
        == reference_bm25_scores(texts)[:, 3:30]
    ).all()


def test_document_weight_sum_is_exactly_representable():
    statistics = CorpusStatistics(
        np.ones(2**20, int), documents=10**11, words=10**16, text_bytes=0
    )
    _, weights = compute_text_weights(
        pa.array([" ".join(map(str, range(500_000)))]), statistics
    )
    assert 2**20 < weights.sum() < 2**23


def nonzero_term_ids(matrix: np.ndarray) -> Ragged:
    return Ragged.from_lists([np.flatnonzero(row) for row in matrix], "i4")


def assert_top_k_hits(
    weights: np.ndarray, query_mask: np.ndarray, shard_rows: int, depth: int
) -> None:
    """Compare top-k hits with brute force. `weights` has shape (documents, terms) and `query_mask` (queries, terms)."""

    def build_shard(doc_numbers: np.ndarray) -> Shard:
        doc_weights = weights[doc_numbers]
        return Shard.invert(
            np.array([(i, 0, 0) for i in doc_numbers], DOCUMENT),
            nonzero_term_ids(doc_weights),
            doc_weights[doc_weights > 0],
        )

    doc_numbers = np.arange(len(weights))
    origins = np.arange(len(query_mask)) * len(weights) // len(query_mask)
    hits = Hits.found_in(
        map(build_shard, doc_numbers.reshape(-1, shard_rows)),
        nonzero_term_ids(query_mask),
        origins,
        depth,
    )
    expected = np.lexsort(
        ((doc_numbers - origins[:, None]) % len(doc_numbers), -(query_mask @ weights.T))
    )[:, :depth]
    assert [
        hits.documents["number"][ranking].tolist() for ranking in hits.rankings()
    ] == expected.tolist()


def test_skips_scoring_and_ranking_when_shard_cannot_improve_hits(monkeypatch):
    shard_scores = []
    ranked_counts = []
    original_scores = Scorer.scores
    original_improved = retrieval._improved
    monkeypatch.setattr(
        Scorer,
        "scores",
        lambda *args: shard_scores.append(original_scores(*args)) or shard_scores[-1],
    )
    monkeypatch.setattr(
        retrieval,
        "_improved",
        lambda rows, *args: ranked_counts.append(len(rows))
        or original_improved(rows, *args),
    )
    weights = np.zeros((300, 11), int)
    query_mask = np.zeros((50, 11), bool)
    weights[:100, :10], weights[100:, :10], query_mask[:, :10] = 9, 2, True
    # For a single query, a rare term boosts one low-scoring document just above the high-scoring ones.
    weights[250, 10], query_mask[7, 10] = 71, True
    assert_top_k_hits(weights, query_mask, shard_rows=100, depth=5)
    assert [scores.any(axis=0).sum() for scores in shard_scores] == [
        50,
        0,
        1,
    ] and ranked_counts == [50, 1]


@pytest.mark.parametrize("queries", [1, 64, 247, 250, 256, 300])
def test_score_bound_pruning_preserves_hits_and_ties(queries):
    rng = np.random.default_rng(queries)
    term_probs = 0.9 / np.arange(1, 61)
    weights = rng.integers(1, 3, (1_200, 60)) * (rng.random((1_200, 60)) < term_probs)
    assert_top_k_hits(
        weights, rng.random((queries, 60)) < term_probs, shard_rows=100, depth=3
    )


@pytest.mark.parametrize("depth", [2, 5, 400])
def test_pads_hits_with_zero_score_documents_without_ranking(monkeypatch, depth):
    ranked_counts = []
    original_improved = retrieval._improved
    monkeypatch.setattr(
        retrieval,
        "_improved",
        lambda rows, *args: ranked_counts.append(len(rows))
        or original_improved(rows, *args),
    )
    weights = np.zeros((300, 2), int)
    query_mask = np.zeros((100, 2), bool)
    # Only the last query has a term. Its tie-break order starts at 297, so both matching documents come early in it.
    weights[:, 0], weights[[0, 298], 1], query_mask[99, 1] = 4, 3, True
    assert_top_k_hits(weights, query_mask, shard_rows=100, depth=depth)
    assert ranked_counts == [1, 1]


def test_each_task_searches_one_whole_file_at_any_split_size(spark, set_conf, tmp_path):
    def build_shard_row(doc_number: int) -> dict:
        terms = Ragged.from_lists([range(doc_number, doc_number + 100)], "i4")
        return Shard.invert(
            np.array([(doc_number, 1, 100)], DOCUMENT), terms, np.ones(100)
        ).to_row()

    docs_by_file = (
        np.arange(10 * spark.sparkContext.defaultParallelism).reshape(-1, 10).tolist()
    )
    for doc_numbers in docs_by_file:
        pq.write_table(
            pa.Table.from_pylist(list(map(build_shard_row, doc_numbers))),
            tmp_path / str(doc_numbers[0]),
            row_group_size=1,
        )
    split_size = str((tmp_path / "0").stat().st_size * 2 // 5)
    set_conf("spark.sql.files.maxPartitionBytes", split_size)
    shards_df = spark.read.parquet(str(tmp_path))
    query = Ragged.from_lists([[99]], "i4")
    with retrieval.search(
        shards_df, query, np.array([0]), np.arange(0), depth=100
    ) as hits_df:
        docs_by_task = [
            np.frombuffer(row.documents, DOCUMENT)["number"].tolist()
            for row in hits_df.collect()
        ]
    assert sorted(docs_by_task) == docs_by_file
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


def reference_packing(
    texts: list[str], window: int, windows_per_chain: int, hits_per_seed: int
) -> list[int]:
    """Pack by ranking the whole corpus for each seed, and return the document ID of each packed token."""
    scores = reference_bm25_scores(texts)
    token_counts = [len(ids) // 4 for _, ids in encode_rows(list(enumerate(texts)))]
    unused = set(range(len(texts)))
    chains = [
        [] for _ in range(math.ceil(sum(token_counts) / window / windows_per_chain))
    ]
    while unused:
        candidates = list(unused)
        for chain_index, chain in enumerate(chains):
            origin, offset = (
                chain_index * len(texts) // len(chains),
                len(chain) % window,
            )
            seed_scores, target_length = (
                (scores[chain[-offset]], len(chain) - offset + window)
                if offset
                else (0 * scores[0], 0)
            )
            for doc_id in sorted(
                candidates, key=lambda i: (-seed_scores[i], (i - origin) % len(texts))
            )[:hits_per_seed]:
                if doc_id in unused:
                    unused.remove(doc_id)
                    chain += [doc_id] * token_counts[doc_id]
                    if len(chain) >= target_length:
                        break
    splits = [
        (chain[: len(chain) // window * window], chain[len(chain) // window * window :])
        for chain in chains
    ]
    return [doc_id for parts in zip(*splits) for part in parts for doc_id in part]


def token_doc_ids(segments_df) -> list[int]:
    return [
        row.doc_id
        for row in segments_df.orderBy("sequence_id", "offset").collect()
        for _ in range(row.length)
    ]


# Many documents are duplicates, which produces tied scores.
TEXTS = [generate_text(i % 210, 20 + i % 30, vocabulary=100) for i in range(300)]


@pytest.mark.parametrize(
    "hits, partitions, shard_rows", [(4, 3, 20), (256, 1, 2_048), (256, 7, 11)]
)
def test_packing_matches_brute_force_for_any_partitioning(
    spark, monkeypatch, hits, partitions, shard_rows
):
    # With many chains and few hits per seed, chains contend for the same documents and have to query again.
    monkeypatch.setattr(packing, "WINDOWS_PER_CHAIN", 3)
    monkeypatch.setattr(packing, "HITS_PER_SEED", hits)
    monkeypatch.setattr(retrieval, "FAN_IN", partitions + 1)
    docs_df = documents(spark, enumerate(TEXTS)).repartition(partitions)
    segments_df = pack_by_retrieval(
        docs_df, tokenizer_path(PACKING_TOKENIZER), window=200, shard_rows=shard_rows
    )
    assert token_doc_ids(segments_df) == reference_packing(TEXTS, 200, 3, hits)


def test_broadcast_size_per_pass_is_bounded(spark, monkeypatch):
    broadcast_sizes = []
    original_search = packing.search

    def search_spy(shards, queries, origins, used, depth):
        broadcast_sizes.append((len(queries.values), len(used)))
        return original_search(shards, queries, origins, used, depth)

    monkeypatch.setattr(packing, "search", search_spy)
    monkeypatch.setattr(packing, "WINDOWS_PER_CHAIN", 2)
    monkeypatch.setattr(packing, "MAX_QUERY_TERMS", 150)
    monkeypatch.setattr(packing, "MAX_RECENT_DOCUMENTS", 60)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_all_tokens_packed(
        pack(spark, enumerate(TEXTS), window=1_000).collect(), list(enumerate(TEXTS))
    )
    max_terms, max_used_docs = map(max, zip(*broadcast_sizes))
    assert 150 <= max_terms < 150 + 50 and 0 < max_used_docs < 60


def test_no_pass_reads_more_used_postings_than_unused_ones(spark, monkeypatch):
    used_fractions = []
    original_search = packing.search

    def search_spy(shards, queries, origins, used, depth):
        indexed_docs = np.concatenate(
            [np.frombuffer(row.documents, DOCUMENT) for row in shards.collect()]
        )
        used_fractions.append(
            np.average(
                np.isin(indexed_docs["number"], used), weights=indexed_docs["terms"]
            )
        )
        return original_search(shards, queries, origins, used, depth)

    monkeypatch.setattr(packing, "search", search_spy)
    texts = [
        generate_text(i, 150 if i % 5 == 0 else 4, vocabulary=300) for i in range(200)
    ]
    segments_df = pack(spark, enumerate(texts), window=400)
    assert token_doc_ids(segments_df) == reference_packing(
        texts, 400, packing.WINDOWS_PER_CHAIN, packing.HITS_PER_SEED
    )
    assert 0 < max(used_fractions) <= 0.5


def test_each_text_is_split_into_words_once(spark, monkeypatch):
    split_count = spark.sparkContext.accumulator(0)
    original_count_terms = bm25.count_terms
    monkeypatch.setattr(
        bm25,
        "count_terms",
        lambda texts: split_count.add(len(texts)) or original_count_terms(texts),
    )
    # The term frequency in the last text does not fit in 16 bits.
    texts = [*TEXTS[:20], " ".join(TEXTS[0].split()[:1] * 2**16)]
    segments_df = pack(spark, enumerate(texts))
    assert token_doc_ids(segments_df) == reference_packing(
        texts, 2_048, packing.WINDOWS_PER_CHAIN, packing.HITS_PER_SEED
    )
    assert split_count.value == len(texts)


def test_each_staged_dataframe_has_at_most_one_shuffle(spark, monkeypatch, capsys):
    shuffle_counts, original_stage = [], packing.stage

    def stage_spy(df, options):
        df.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
        return original_stage(df, options)

    monkeypatch.setattr(packing, "stage", stage_spy)
    assert_all_tokens_packed(
        pack(spark, enumerate(TEXTS[:5])).collect(), list(enumerate(TEXTS[:5]))
    )
    assert max(shuffle_counts) == 1


@pytest.mark.parametrize("used", [[], [5], [2**39, 3, 3, 9], [7, 2**39, 3, 0]])
def test_removes_used_documents_from_shard_in_any_order(used):
    doc_numbers = np.array([7, 0, 2**39, 3])
    doc_metadata = np.array(
        [(doc_number, 1, 1) for doc_number in doc_numbers], DOCUMENT
    )
    shard = Shard.invert(
        doc_metadata, nonzero_term_ids(np.eye(4)), np.arange(4)
    ).without(np.array(used, np.int64))
    remaining = [
        i for i, doc_number in enumerate(doc_numbers) if doc_number not in used
    ]
    assert (
        shard.documents.tolist() == doc_metadata[remaining].tolist()
        and shard.weights.tolist() == remaining
    )


def test_most_sequences_contain_a_single_topic(spark):
    def generate_topic_text(topic: int, seed: int) -> str:
        return " ".join(
            f"{word}{topic}" for word in generate_text(seed, 9, vocabulary=10).split()
        )

    segments = pack(
        spark, [(i, generate_topic_text(i % 6, i)) for i in range(600)], window=128
    ).collect()
    topics_by_sequence = defaultdict(set)
    for segment in segments:
        topics_by_sequence[segment.sequence_id].add(segment.doc_id % 6)
    assert np.mean([len(topics) == 1 for topics in topics_by_sequence.values()]) > 0.9


def test_duplicate_documents_do_not_cause_chain_contention(spark, monkeypatch):
    search_calls, original_search = [], packing.search
    monkeypatch.setattr(
        packing,
        "search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    monkeypatch.setattr(packing, "WINDOWS_PER_CHAIN", 3)
    segments_df = pack(
        spark, [(i, generate_text(0, 20)) for i in range(6_000)], window=300
    )
    partition_sizes = Counter(
        partition
        for partition, in segments_df.selectExpr("spark_partition_id()").collect()
    )
    assert (
        max(partition_sizes.values()) < 0.4 * partition_sizes.total()
        and len(search_calls) <= 6
    )


def test_assembled_sequences_are_padded(spark):
    rows = [(None, "one two three"), (2, "one two three")]
    ids = np.frombuffer(encode_rows(rows)[0][1], "<u4").tolist()
    first, last = (
        assemble_sequences(pack(spark, rows, window=6), window=6, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert (first.doc_ids, first.lengths, last.doc_ids, last.lengths) == (
        [None, 2],
        [4, 2],
        [2],
        [2],
    )
    assert np.frombuffer(first.ids + last.ids, "<u4").tolist() == [
        *ids,
        *ids,
        9,
        9,
        9,
        9,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words(spark, rows):
    segments_df = pack(spark, rows)
    assert sorted((row.doc_id, row.length) for row in segments_df.collect()) == [
        (doc_id, 1) for doc_id, _ in rows
    ]
    assert assemble_sequences(segments_df).count() == bool(rows)
