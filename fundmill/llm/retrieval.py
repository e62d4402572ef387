"""Exact BM25 retrieval over a full corpus, scoring a query batch against every shard of a stored inverted index.

Weights are integers and tie-breaking is deterministic, so the hits do not depend on how the corpus is sharded.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundmill.llm.bm25 import TERMS
from fundmill.llm.frames import small_arrow_batches, with_setting
from fundmill.llm.ragged import Ragged, sizes_to_bounds, chunk_by_size, ranges
from fundmill.tasks import Batches
from fundmill.workspace import stage

# Per-document index metadata: document number, token count and distinct term count.
DOCUMENT = np.dtype([("number", "<i8"), ("tokens", "<i8"), ("terms", "<i4")])

# A hit is packed into one integer: the score, then this many low bits that identify the document and break ties.
NUMBER_BITS = 40
NO_HIT = -1

SHARD_FIELDS = {
    "documents": DOCUMENT,
    "terms": "<i4",
    "lengths": "<i4",
    "holders": "<u2",
    "weights": "<u2",
}
SHARD = ", ".join(f"{name} binary" for name in SHARD_FIELDS)
HITS = "ranks binary, documents binary"

# Small row groups let a task read a few shards at a time.
INDEX_STORAGE = {
    "compression": "zstd",
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

# Matrix multiplication is faster for terms whose document share times query share exceeds this value squared.
DENSE_SHARE = 0.08

# A matrix with fewer documents or queries than this takes longer to fill than to multiply.
MIN_DENSE_SIDE = 256

# Queries containing a term are fetched in bundles of this size, each about as fast as fetching a single query.
BUNDLE = 8

# Accumulate weights and rank hits in slices to keep temporary arrays in the CPU cache.
SLICE_BUNDLES = 2**15
SLICE_QUERIES = 128

# Approximate maximum number of upstream tasks whose hits a single task merges.
FAN_IN = 16


def _argsort_by_term(terms: Ragged) -> np.ndarray:
    return (
        np.sort(terms.values.astype(np.int64) << 32 | np.arange(len(terms.values)))
        & 2**32 - 1
    )


def _is_in(numbers: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Test membership by binary search. `np.isin` is much slower because it first hashes `lookup` to deduplicate it."""
    lookup = np.sort(lookup)
    return np.searchsorted(lookup, numbers, side="right") > np.searchsorted(
        lookup, numbers
    )


def _iter_row_arrays(batches: Batches, types: dict) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield [
                np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in types.items()
            ]


@dataclass(frozen=True)
class Shard:
    """An inverted index over a subset of `documents`.

    The posting list for `terms[i]` is the next `lengths[i]` entries of `holders` (document indices) and `weights`.
    """

    documents: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    @classmethod
    def invert(
        cls, documents: np.ndarray, terms: Ragged, weights: np.ndarray
    ) -> "Shard":
        order = _argsort_by_term(terms)
        return cls(
            documents,
            *np.unique(terms.values, return_counts=True),
            terms.owners[order],
            weights[order],
        )

    def without(self, numbers: np.ndarray) -> "Shard":
        keep_doc = ~_is_in(self.documents["number"], numbers)
        if keep_doc.all():
            return self
        keep_mask = keep_doc.take(self.holders)
        lengths = Ragged(keep_mask, sizes_to_bounds(self.lengths)).reduce(np.add)
        indices = np.flatnonzero(keep_mask)
        doc_idx = (
            (np.cumsum(keep_doc) - 1).astype(np.uint16).take(self.holders.take(indices))
        )
        active = np.flatnonzero(lengths)
        return Shard(
            self.documents[keep_doc],
            self.terms[active],
            lengths[active],
            doc_idx,
            self.weights.take(indices),
        )

    def postings(self, term_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated document indices and weights of the selected posting lists."""
        indices = ranges(
            sizes_to_bounds(self.lengths)[term_idx], self.lengths[term_idx]
        )
        return self.holders.take(indices), self.weights.take(indices)

    def to_row(self) -> dict[str, bytes]:
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in SHARD_FIELDS.items()
        }


def _iter_shards_excluding(batches: Batches, numbers: np.ndarray) -> Iterator[Shard]:
    shards = (
        Shard(*arrays).without(numbers)
        for arrays in _iter_row_arrays(batches, SHARD_FIELDS)
    )
    return (shard for shard in shards if len(shard.documents))


@contextmanager
def _one_partition_per_file(spark: SparkSession) -> Iterator[None]:
    """Configure Spark actions in this context to stream each index file as a single partition.

    Files are balanced by workload and store their highest-scoring shards first. Size-based splits would lose both
    properties.
    """
    oversized_bytes = str(2**42)
    with (
        with_setting(spark, "spark.sql.files.maxPartitionBytes", oversized_bytes),
        with_setting(spark, "spark.sql.files.openCostInBytes", oversized_bytes),
        small_arrow_batches(spark),
    ):
        yield


def compact_index(shards: DataFrame, used: np.ndarray) -> DataFrame:
    """Rewrite the index without the documents in `used`, which must be bounded in size."""

    def rewrite(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist([shard.to_row()])
            for shard in _iter_shards_excluding(batches, used)
        )

    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    with _one_partition_per_file(shards.sparkSession):
        return stage(
            shards.coalesce(parallelism).mapInArrow(rewrite, SHARD), INDEX_STORAGE
        )


class Scorer:
    """Scores shards using an inverted index over a batch of queries, each a set of terms."""

    def __init__(self, queries: Ragged):
        self._width = len(queries)
        query_counts = np.bincount(queries.values, minlength=TERMS)
        self._bounds = sizes_to_bounds(-(-query_counts // BUNDLE))
        # Pad each term's last bundle with dummy queries, whose scores are discarded.
        padding = (self._width + np.arange(BUNDLE)).astype(
            np.min_scalar_type(self._width + BUNDLE)
        )
        self._bundles = np.tile(padding, (self._bounds[-1], 1))
        query_idx = queries.owners.astype(padding.dtype).take(_argsort_by_term(queries))
        self._bundles.put(ranges(BUNDLE * self._bounds[:-1], query_counts), query_idx)

    def _askers(self, starts: np.ndarray, bundles: np.ndarray) -> np.ndarray:
        return self._bundles.take(ranges(starts, bundles), axis=0).ravel()

    def _sparse_scores(
        self,
        shard: Shard,
        term_idx: np.ndarray,
        starts: np.ndarray,
        bundles: np.ndarray,
    ) -> np.ndarray:
        """Accumulate partial scores, posting by posting, for the terms at `term_idx`."""
        scores = np.zeros((len(shard.documents), self._width + BUNDLE), np.float32)
        doc_idx, weights = shard.postings(term_idx)
        # Process postings in document order so the score accumulators stay in the CPU cache.
        doc_order = np.argsort(doc_idx, kind="stable")
        term_idx = np.repeat(term_idx, shard.lengths[term_idx]).take(doc_order)
        row_offsets = doc_idx.take(doc_order) * np.int64(scores.shape[1])
        weights = np.float32(weights.take(doc_order))
        starts = starts.take(term_idx)
        bundles = bundles.take(term_idx)
        fanout = BUNDLE * bundles
        for chunk in chunk_by_size(bundles, SLICE_BUNDLES):
            flat_idx = np.repeat(row_offsets[chunk], fanout[chunk])
            flat_idx += self._askers(starts[chunk], bundles[chunk])
            np.add.at(
                scores.reshape(-1), flat_idx, np.repeat(weights[chunk], fanout[chunk])
            )
        return scores

    def scores(self, shard: Shard, thresholds: np.ndarray | int = 0) -> np.ndarray:
        """Return a document-by-query score matrix. A query may get zeros if no document reaches its threshold."""
        height, width = len(shard.documents), self._width
        starts = self._bounds.take(shard.terms)
        bundles = self._bounds.take(shard.terms + 1) - starts
        fanout = BUNDLE * bundles
        is_dense = fanout * shard.lengths > DENSE_SHARE**2 * max(
            height, MIN_DENSE_SIDE
        ) * max(width, MIN_DENSE_SIDE)
        sparse_scores = self._sparse_scores(
            shard, np.flatnonzero(~is_dense & (fanout > 0)), starts, bundles
        )

        dense = np.flatnonzero(is_dense)
        positions, (doc_idx, weights) = np.arange(len(dense)), shard.postings(dense)
        doc_mat = np.zeros((len(dense), height), np.float32)
        query_mat = np.zeros((width + BUNDLE, len(dense)), bool)
        doc_mat.put(
            np.repeat(positions * height, shard.lengths[dense]) + doc_idx, weights
        )
        query_mat[
            self._askers(starts[dense], bundles[dense]),
            np.repeat(positions, fanout[dense]),
        ] = True

        # Dense terms contribute at most the sum of the query terms' maximum weights or the largest per-document
        # total, whichever is lower.
        upper_bounds = np.minimum(
            query_mat @ doc_mat.max(axis=1), doc_mat.sum(axis=0).max()
        )
        candidates = np.flatnonzero(
            (sparse_scores.max(axis=0) + upper_bounds)[:width] >= thresholds
        )
        scores = np.zeros((width, height), np.float32)
        scores[candidates] = (
            query_mat[candidates] @ doc_mat + sparse_scores.take(candidates, axis=1).T
        )
        return scores.T


def _tie_break_key(origins: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Return keys that decrease as `numbers` count up from `origins` and wrap to 0. The mapping is its own inverse."""
    return origins - 1 - numbers & 2**NUMBER_BITS - 1


def _merge_top_k(ranks: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the top k values per row across both arrays, with the lowest first. k is the width of `ranks`."""
    return np.partition(np.hstack([ranks, candidates]), candidates.shape[1])[
        :, candidates.shape[1] :
    ]


def _score_thresholds(ranks: np.ndarray) -> np.ndarray:
    """Return the lowest positive score that can still enter each query's top k."""
    return np.maximum(ranks[:, 0] >> NUMBER_BITS, 1)


def _improved(
    ranks: np.ndarray, origins: np.ndarray, scores: np.ndarray, numbers: np.ndarray
) -> np.ndarray:
    """Return each query's top-k `ranks`, updated with its `scores` for the documents identified by `numbers`."""
    flat_idx = np.flatnonzero(
        scores >= _score_thresholds(ranks)[:, None].astype(np.float32)
    )
    row_offsets = np.arange(len(ranks) + 1) * len(numbers)
    counts = np.diff(np.searchsorted(flat_idx, row_offsets))
    query_idx = np.repeat(np.arange(len(ranks)), counts)
    doc_idx = flat_idx - np.repeat(row_offsets[:-1], counts)
    tie_keys = _tie_break_key(origins[query_idx], numbers[doc_idx])
    packed_hits = scores[query_idx, doc_idx].astype(np.int64) << NUMBER_BITS | tie_keys
    candidates = np.full((len(ranks), counts.max()), NO_HIT)
    candidates[np.arange(counts.max()) < counts[:, None]] = packed_hits
    return _merge_top_k(ranks, candidates)


def _pad_with_zero_scores(
    ranks: np.ndarray, origins: np.ndarray, numbers: np.ndarray
) -> np.ndarray:
    """Pad the positive-score `ranks` with zero-score documents from `numbers`, chosen in tie-break order."""
    numbers, padded = np.sort(numbers), ranks.copy()
    offsets = np.arange(min(ranks.shape[1], len(numbers)))
    for query in np.flatnonzero(ranks[:, 0] == NO_HIT):
        query_ranks, origin = ranks[query], origins[query]
        tie_keys = _tie_break_key(
            origin,
            numbers.take(np.searchsorted(numbers, origin) + offsets, mode="wrap"),
        )
        padding = np.setdiff1d(
            tie_keys,
            query_ranks[query_ranks != NO_HIT] & 2**NUMBER_BITS - 1,
            assume_unique=True,
        )
        padded[query] = _merge_top_k(query_ranks[None], padding[None])
    return padded


@dataclass(frozen=True)
class Hits:
    """Top-k results: one row of `ranks` per query, worst hit first, and the referenced `documents` sorted by number.

    Each query breaks ties by document number, starting from its entry in `origins` and wrapping around.
    """

    origins: np.ndarray
    ranks: np.ndarray
    documents: np.ndarray

    @classmethod
    def found_in(
        cls, shards: Iterable[Shard], queries: Ragged, origins: np.ndarray, depth: int
    ) -> "Hits":
        scorer = Scorer(queries)
        ranks = np.full((len(queries), depth), NO_HIT)
        seen = [np.empty(0, DOCUMENT)]
        for shard in shards:
            thresholds = _score_thresholds(ranks)
            scores = scorer.scores(shard, thresholds).T
            seen.append(shard.documents)
            to_update = np.flatnonzero(scores.max(axis=1) >= thresholds)
            for chunk in (
                to_update[i : i + SLICE_QUERIES]
                for i in range(0, len(to_update), SLICE_QUERIES)
            ):
                ranks[chunk] = _improved(
                    ranks[chunk],
                    origins[chunk],
                    scores[chunk],
                    shard.documents["number"],
                )
        documents = np.concatenate(seen)
        return cls._of(
            origins,
            _pad_with_zero_scores(ranks, origins, documents["number"]),
            documents,
        )

    @classmethod
    def _of(
        cls, origins: np.ndarray, ranks: np.ndarray, documents: np.ndarray
    ) -> "Hits":
        hit_docs = documents[
            _is_in(
                documents["number"],
                _tie_break_key(origins[:, None], ranks)[ranks != NO_HIT],
            )
        ]
        return cls(origins, ranks, hit_docs[np.argsort(hit_docs["number"])])

    @classmethod
    def merged(cls, batches: Batches, origins: np.ndarray) -> "Hits | None":
        """Merge `HITS` rows one at a time, keeping the top k hits per query."""

        def merge_row(acc: Hits | None, arrays: list[np.ndarray]) -> Hits:
            ranks = arrays[0].reshape(len(origins), -1)
            documents = arrays[1]
            if acc is None:
                return cls(origins, ranks, documents)
            return cls._of(
                origins,
                _merge_top_k(acc.ranks, ranks),
                np.concatenate([acc.documents, documents]),
            )

        return reduce(
            merge_row,
            _iter_row_arrays(batches, {"ranks": "<i8", "documents": DOCUMENT}),
            None,
        )

    def rankings(self) -> Iterator[np.ndarray]:
        """Yield each query's hits as indices into `documents`, best first."""
        numbers = np.ascontiguousarray(self.documents["number"])
        for origin, query_ranks in zip(self.origins, np.sort(self.ranks)[:, ::-1]):
            yield np.searchsorted(
                numbers, _tie_break_key(origin, query_ranks[query_ranks != NO_HIT])
            )

    def to_batch(self) -> pa.RecordBatch:
        return pa.record_batch(
            {"ranks": [self.ranks.tobytes()], "documents": [self.documents.tobytes()]}
        )


@contextmanager
def search(
    shards: DataFrame,
    queries: Ragged,
    origins: np.ndarray,
    used: np.ndarray,
    depth: int,
) -> Iterator[DataFrame]:
    """Yield a few `HITS` rows in one partition that merge into each query's top `depth` documents, excluding `used`.

    `queries` and `used` are broadcast for the lifetime of the context, so the caller must bound their size.
    """
    sc = shards.sparkSession.sparkContext
    broadcast = sc.broadcast((queries.values, queries.bounds, used))

    def search_partition(batches: Batches) -> Batches:
        terms, bounds, excluded = broadcast.value
        yield Hits.found_in(
            _iter_shards_excluding(batches, excluded),
            Ragged(terms, bounds),
            origins,
            depth,
        ).to_batch()

    def merge_partition(batches: Batches) -> Batches:
        if top_hits := Hits.merged(batches, origins):
            yield top_hits.to_batch()

    num_partitions = sc.defaultParallelism
    hits = shards.coalesce(num_partitions).mapInArrow(search_partition, HITS)
    while (num_partitions := math.ceil(num_partitions / FAN_IN)) > 1:
        hits = hits.repartition(num_partitions).mapInArrow(merge_partition, HITS)
    try:
        with _one_partition_per_file(shards.sparkSession):
            yield hits.repartition(1)
    finally:
        broadcast.destroy()
