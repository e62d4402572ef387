"""BM25 (Robertson and Zaragoza, 2009): corpus statistics and per-document term weights."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.frames import SLICE_BYTES, small_arrow_batches, sanitized_text
from fundmill.llm.ragged import Ragged, chunk_by_bytes
from fundmill.llm.words import NON_ALPHANUMERIC, split_words
from fundmill.tasks import Batches

# Number of hash buckets for words, which keeps the statistics a fixed size regardless of corpus size.
TERMS = 2**20

K1, B = 1.2, 0.75

# Weights are quantised to integers with a scale of at most `MAX_STEPS`, and sum to at most about
# `MAX_TOTAL_WEIGHT` per document. Their sums are therefore exact in float32, regardless of summation order.
MAX_STEPS = 1_024
MAX_TOTAL_WEIGHT = 2**22

# Term counts do not depend on corpus statistics, so they can be stored first. Most are 1 and need little storage.
COUNTED = "text_bytes bigint, terms binary, counts binary"


def count_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the distinct terms of each text and their term frequencies."""
    hashes = split_words(texts, NON_ALPHANUMERIC).hashes()
    return Ragged((hashes.values & (TERMS - 1)).astype(np.int32), hashes.bounds).tally()


@dataclass(frozen=True)
class CorpusStatistics:
    documents_with_term: np.ndarray
    documents: int
    words: int
    text_bytes: int

    def idf(self, terms: np.ndarray) -> np.ndarray:
        doc_freq = self.documents_with_term[terms]
        return np.log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5))

    @property
    def steps_per_unit(self) -> float:
        """The scale factor used to quantise weights.

        For a document of any length, the saturated term frequencies sum to less than `(K1 + 1) / (K1 * B)` times
        the average document length.
        """
        upper_bound = (
            np.log1p(self.documents) * (K1 + 1) / (K1 * B) * self.words / self.documents
        )
        return min(MAX_TOTAL_WEIGHT / max(upper_bound, 1), MAX_STEPS)


def counted(texts: pa.Array) -> pa.RecordBatch:
    """Return one row per text in the `COUNTED` schema, which holds all per-document inputs to BM25."""
    chunks = (count_terms(texts[rows]) for rows in chunk_by_bytes(texts, SLICE_BYTES))
    arrays = [
        (terms.to_arrow(), Ragged(counts.astype("i4"), terms.bounds).to_arrow())
        for terms, counts in chunks
    ]
    terms, counts = map(pa.concat_arrays, zip(*arrays))
    return pa.record_batch(
        {"text_bytes": Ragged.from_arrow(texts).sizes, "terms": terms, "counts": counts}
    )


def unpack_term_counts(rows: pa.RecordBatch) -> tuple[Ragged, np.ndarray]:
    """Unpack the distinct terms and term frequencies of each `COUNTED` row."""
    return Ragged.from_arrow(rows["terms"], "i4"), Ragged.from_arrow(
        rows["counts"], "i4"
    ).values.astype(np.int64)


def aggregate_term_statistics(rows: DataFrame) -> CorpusStatistics:
    """Aggregate `COUNTED` rows into corpus statistics. Each task pre-aggregates to avoid skew from frequent words."""

    def aggregate_partition(batches: Batches) -> Batches:
        counters = np.zeros(TERMS + 3, np.int64)
        for chunk in (
            batch[span]
            for batch in batches
            for span in chunk_by_bytes(batch["terms"], SLICE_BYTES)
        ):
            terms, counts = unpack_term_counts(chunk)
            np.add.at(counters, terms.values, 1)
            counters[TERMS:] += (
                len(chunk),
                counts.sum(),
                chunk["text_bytes"].to_numpy().sum(),
            )
        nonzero = np.flatnonzero(counters)
        yield pa.record_batch(
            {"counter": nonzero.astype(np.int32), "count": counters[nonzero]}
        )

    cores = rows.sparkSession.sparkContext.defaultParallelism
    partial = (
        rows.select("text_bytes", "terms", "counts")
        .coalesce(cores)
        .mapInArrow(aggregate_partition, "counter int, count bigint")
    )
    with small_arrow_batches(rows.sparkSession):
        aggregated = (
            partial.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
        )
    totals = np.zeros(TERMS + 3, np.int64)
    totals[aggregated["counter"].to_numpy()] = aggregated["count"].to_numpy()
    return CorpusStatistics(totals[:TERMS], *totals[TERMS:].tolist())


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute corpus statistics from raw texts."""

    def count_partition(batches: Batches) -> Batches:
        return (counted(batch["text"]) for batch in batches)

    return aggregate_term_statistics(
        docs.select(sanitized_text()).mapInArrow(count_partition, COUNTED)
    )


def compute_term_weights(
    terms: Ragged, counts: np.ndarray, statistics: CorpusStatistics
) -> np.ndarray:
    """Compute BM25 weights from term counts, quantised to integers."""
    relative_length = (
        Ragged(counts, terms.bounds).reduce(np.add)
        * statistics.documents
        / max(statistics.words, 1)
    )
    saturated_tf = (
        counts
        * (K1 + 1)
        / (counts + np.repeat(K1 * (1 - B + B * relative_length), terms.sizes))
    )
    return np.rint(
        statistics.idf(terms.values) * saturated_tf * statistics.steps_per_unit
    ).astype(np.uint16)


def compute_text_weights(
    texts: pa.Array, statistics: CorpusStatistics
) -> tuple[Ragged, np.ndarray]:
    """Return the distinct terms of each raw text and their BM25 weights."""
    terms, counts = unpack_term_counts(counted(texts))
    return terms, compute_term_weights(terms, counts, statistics)


def most_frequent_terms(terms: Ragged, counts: np.ndarray) -> np.ndarray:
    """Return each text's most frequent term, which usually indicates its language, or 0 if it has no terms."""
    return (
        Ragged(counts * TERMS + terms.values, terms.bounds).reduce(np.maximum) % TERMS
    ).astype(np.int32)
