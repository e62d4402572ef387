"""Pack lexically related documents into training sequences.

Implements structured packing by retrieval (Staniszewski et al., 2023). Each window provides the seed document for the
next, so windows form chains, and many chains are built in parallel. In each pass, the seeds of all chains query every
shard of the BM25 index, then claim their top-ranked unused documents in chain order. Every seed therefore retrieves
from the whole corpus.

Documents, their placements and the index of unused documents are stored as tables. The driver holds only the chain
state and the documents used since the last index compaction, both of which are bounded in size.
"""

import math
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.llm.bm25 import (
    COUNTED,
    most_frequent_terms,
    counted,
    aggregate_term_statistics,
    unpack_term_counts,
    compute_term_weights,
)
from fundmill.llm.frames import (
    SLICE_BYTES,
    CachedBroadcast,
    broadcast_if_small,
    doc_id,
    sanitized_text,
    with_setting,
)
from fundmill.llm.ragged import Ragged, sizes_to_bounds, chunk_by_bytes, ranges
from fundmill.llm.retrieval import (
    DOCUMENT,
    INDEX_STORAGE,
    SHARD,
    Hits,
    Shard,
    compact_index,
    search,
)
from fundmill.llm.tokens import END_ID, ID_TYPE, Encoder
from fundmill.operators.ordering import IDS_PER_PARTITION
from fundmill.tasks import Batches, arrow_schema, rebatched
from fundmill.workspace import scratch_folder, stage

WINDOW = 2048

# Approximate bytes of text a task tokenizes into one file, and the maximum number of those files per indexing task.
TASK_BYTES = 32 * 2**20
FILES_PER_INDEX_TASK = 4

# Longer chains need more passes but leave fewer partial windows at the end.
WINDOWS_PER_CHAIN = 16

# Limits on per-task memory. Larger corpora get longer chains and more shards instead.
MAX_CHAINS = 2_048
SHARD_ROWS = 2_048
SHARD_TERMS = 2**20

# If earlier seeds in a pass claim all of a seed's hits, its query is retried in the next pass.
HITS_PER_SEED = 256

# Limits on per-pass broadcast size. Excess seeds are deferred to the next pass, and the index is compacted early.
MAX_QUERY_TERMS = 2**23
MAX_RECENT_DOCUMENTS = 2**17

NO_SEED = -1

ANALYSED = f"doc_id bigint, tokens bigint, commonest int, ids binary, {COUNTED}"
PLACES = "number bigint, chain bigint, position bigint, tokens bigint, terms bigint"
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each pass instead of waiting for garbage collection."""
    return with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _stored_id_type(encoder: CachedBroadcast) -> np.dtype:
    return np.min_scalar_type(encoder.value.largest_id)


def _analyze_documents(docs: DataFrame, encoder: CachedBroadcast) -> DataFrame:
    """Stage each document's token ids and term counts, and assign a zero-based `number` in `doc_id` order."""
    schema = arrow_schema(ANALYSED)

    def analyze_batches(batches: Batches) -> Batches:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_by_bytes(batch["text"], 8 * SLICE_BYTES)
        ):
            ids = encoder.value.encode(chunk["text"])
            term_counts = counted(chunk["text"])
            downcast_ids = Ragged(
                ids.values.astype(_stored_id_type(encoder)), ids.bounds
            ).to_arrow()
            top_terms = most_frequent_terms(*unpack_term_counts(term_counts))
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    ids.sizes,
                    top_terms,
                    downcast_ids,
                    *term_counts.columns,
                ],
                schema=schema,
            )
            pa.default_memory_pool().release_unused()

    text_bytes = (
        docs.selectExpr("sum(octet_length(CAST(text AS STRING)))").first()[0] or 0
    )
    num_partitions = max(
        math.ceil(text_bytes / TASK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    # Duplicate rows are interchangeable, so the source partition id is used to spread them across range partitions.
    tiebreakers = {"content": F.xxhash64("text"), "source": F.spark_partition_id()}
    partitioned = (
        docs.select(doc_id(), sanitized_text())
        .withColumns(tiebreakers)
        .repartitionByRange(num_partitions, "doc_id", *tiebreakers)
    )
    analyzed = (
        partitioned.sortWithinPartitions("doc_id", "content")
        .drop(*tiebreakers)
        .mapInArrow(analyze_batches, ANALYSED)
    )
    staged = stage(
        analyzed.withColumn("row", F.monotonically_increasing_id()),
        {"compression": "zstd"},
    )

    partition_id = F.expr(f"CAST(row DIV {IDS_PER_PARTITION} AS INT)")
    partition_ids, row_counts = map(
        np.asarray, staged.groupBy(partition_id).count().toArrow().columns
    )
    partition_offsets = sizes_to_bounds(
        np.bincount(partition_ids, row_counts).astype(np.int64)
    )
    return staged.withColumn(
        "number",
        F.lit(partition_offsets)[partition_id] + F.col("row") % IDS_PER_PARTITION,
    )


def _build_index(documents: DataFrame, shard_rows: int) -> DataFrame:
    """Build and stage index shards of documents with similar language and length, which share most frequent terms."""
    term_stats = CachedBroadcast(
        documents.sparkSession, aggregate_term_statistics(documents)
    )

    def build_shards(batches: Batches) -> Batches:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_by_bytes(batch["terms"], 4 * SHARD_TERMS)
        ):
            for shard_docs in rebatched(
                [chunk], math.ceil(len(chunk) / math.ceil(len(chunk) / shard_rows))
            ):
                terms, counts = unpack_term_counts(shard_docs)
                weights = compute_term_weights(terms, counts, term_stats.value)
                doc_metadata = np.rec.fromarrays(
                    [shard_docs["number"], shard_docs["tokens"], terms.sizes], DOCUMENT
                )
                yield pa.RecordBatch.from_pylist(
                    [Shard.invert(doc_metadata, terms, weights).to_row()]
                )

    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    sort_keys = ("commonest", "tokens", "number")
    num_partitions = (
        math.ceil(len(documents.inputFiles()) / FILES_PER_INDEX_TASK / parallelism)
        * parallelism
        or 1
    )
    clustered = documents.select(*sort_keys, "terms", "counts").repartitionByRange(
        num_partitions, *sort_keys
    )
    # Staging the shards frees the document shuffle files before the shard shuffle is written.
    shards = stage(
        clustered.sortWithinPartitions(*sort_keys).mapInArrow(build_shards, SHARD),
        INDEX_STORAGE,
    )
    # Give each task a mix of shards. Those with a few long documents go first to raise the score threshold early.
    return stage(
        shards.repartition(num_partitions).sortWithinPartitions(F.length("documents")),
        INDEX_STORAGE,
    )


class _Chains:
    """Tracks each chain's length and the seed document of its open window."""

    def __init__(self, count: int, documents: int, window: int):
        self.window = window
        self.lengths = np.zeros(count, np.int64)
        self.seeds = np.full(count, NO_SEED)
        self._seed_terms = np.zeros(count, np.int64)
        # Each chain breaks score ties from its own corpus offset, so chains don't contend for the same duplicate.
        self.origins = np.arange(count) * documents // max(count, 1)

    def asking(self) -> np.ndarray:
        """Return the indices of the chains whose seeds fit within the per-pass query term limit."""
        return np.flatnonzero(sizes_to_bounds(self._seed_terms)[:-1] < MAX_QUERY_TERMS)

    def queries(self, documents: DataFrame) -> Ragged:
        """Return each active chain's seed terms. Without a seed, the query is empty and all documents score equally."""
        seeds = self.seeds[self.asking()]
        seed_docs = (
            documents.where(f"number IN ({', '.join(map(str, seeds))})")
            .select("number", "terms")
            .toArrow()
        )
        terms_by_seed = dict(zip(*(column.to_pylist() for column in seed_docs.columns)))
        return Ragged.from_arrow(
            pa.array([terms_by_seed.get(seed, b"") for seed in seeds]), "i4"
        )

    def claim(self, batches: Batches) -> Batches:
        """Assign each chain, in order, hits until its window is full, or one hit to open a window. Runs in a task."""
        active_chains, placements = self.asking(), []
        hits = Hits.merged(batches, self.origins[active_chains])
        is_available = np.ones(len(hits.documents), bool)
        for chain, ranking in zip(active_chains, hits.rankings()):
            available = ranking[is_available[ranking]]
            offsets = sizes_to_bounds(hits.documents["tokens"][available])
            claimed = available[
                : np.searchsorted(offsets[1:], -self.lengths[chain] % self.window) + 1
            ]
            is_available[claimed] = False
            for (doc_number, num_tokens, num_terms), offset in zip(
                hits.documents[claimed].tolist(), offsets
            ):
                placements.append(
                    (
                        doc_number,
                        chain,
                        self.lengths[chain] + offset,
                        num_tokens,
                        num_terms,
                    )
                )
        yield pa.record_batch(
            list(np.array(placements).T),
            names=["number", "chain", "position", "tokens", "terms"],
        )

    def advance(self, placements: pa.Table) -> None:
        """Apply the placements from one pass. A document that extends into a new window becomes that window's seed."""
        doc_numbers, chain_ids, starts, num_tokens, num_terms = map(
            np.asarray, placements.columns
        )
        np.add.at(self.lengths, chain_ids, num_tokens)
        is_seed = (starts + num_tokens) % self.window <= num_tokens
        self.seeds[chain_ids[is_seed]], self._seed_terms[chain_ids[is_seed]] = (
            doc_numbers[is_seed],
            num_terms[is_seed],
        )
        is_closed = self.lengths % self.window == 0
        self.seeds[is_closed], self._seed_terms[is_closed] = NO_SEED, 0


def _build_chains(
    documents: DataFrame, window: int, shard_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the `chain` and `position` assigned to each document `number`, and the length of each chain."""
    spark = documents.sparkSession
    placements_path = scratch_folder(spark)
    shards = _build_index(documents, shard_rows)
    remaining_docs, total_tokens, remaining_postings = documents.selectExpr(
        "count(*)", "sum(tokens)", "sum(length(terms) DIV 4)"
    ).first()
    num_chains = min(
        math.ceil((total_tokens or 0) / window / WINDOWS_PER_CHAIN),
        remaining_docs,
        MAX_CHAINS,
    )
    chains = _Chains(num_chains, remaining_docs, window)
    empty_table = arrow_schema(PLACES).empty_table()
    buffered = empty_table
    while True:
        used_docs = buffered["number"].to_numpy()
        # Long documents are selected first, so half of the postings go stale well before half of the documents do.
        if (
            len(used_docs) >= min(remaining_docs, MAX_RECENT_DOCUMENTS)
            or buffered["terms"].to_numpy().sum() > remaining_postings
        ):
            spark.createDataFrame(buffered).coalesce(1).write.mode("append").parquet(
                placements_path
            )
            if not remaining_docs:
                return (
                    spark.read.schema(PLACES)
                    .parquet(placements_path)
                    .select("number", "chain", "position"),
                    chains.lengths,
                )
            shards = compact_index(shards, used_docs)
            buffered = empty_table
            used_docs = used_docs[:0]
        with search(
            shards,
            chains.queries(documents),
            chains.origins[chains.asking()],
            used_docs,
            HITS_PER_SEED,
        ) as hits:
            placements = hits.mapInArrow(chains.claim, PLACES).toArrow()
        chains.advance(placements)
        buffered = pa.concat_tables([buffered, placements])
        remaining_docs = remaining_docs - len(placements)
        remaining_postings -= placements["terms"].to_numpy().sum()


def _stretches(
    chain_ids: np.ndarray,
    positions: np.ndarray,
    sizes: np.ndarray,
    lengths: np.ndarray,
    window: int,
) -> tuple:
    """Locate documents in the global token stream: the full windows of all chains, followed by their partial windows.

    Returns two starts and two sizes per document, one for its tokens in full windows and one for the remainder.
    """
    remainders = lengths % window
    full_lengths = (lengths - remainders)[chain_ids]
    offsets = sizes_to_bounds(np.append(lengths - remainders, remainders))
    head_sizes = np.clip(full_lengths - positions, 0, sizes)
    starts = (
        offsets[chain_ids] + positions,
        offsets[len(lengths) + chain_ids] + positions + head_sizes - full_lengths,
    )
    return (
        np.column_stack(starts).ravel(),
        np.column_stack([head_sizes, sizes - head_sizes]).ravel(),
    )


def _split_at_window_boundaries(
    encoder: CachedBroadcast, lengths: np.ndarray, window: int, batches: Batches
) -> Batches:
    """Split documents at window boundaries. Each needs only its own placement, so no grouping of ids is required."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_by_bytes(batch["ids"], 8 * SLICE_BYTES)
    ):
        ids = Ragged.from_arrow(chunk["ids"], _stored_id_type(encoder))
        starts, sizes = _stretches(
            chunk["chain"].to_numpy(),
            chunk["position"].to_numpy(),
            ids.sizes,
            lengths,
            window,
        )
        starts, ends = starts[sizes > 0], (starts + sizes)[sizes > 0]
        piece_counts = (ends - 1) // window - starts // window + 1
        sequence_ids = ranges(starts // window, piece_counts)
        offsets = np.maximum(np.repeat(starts, piece_counts) - sequence_ids * window, 0)
        piece_bounds = sizes_to_bounds(
            np.minimum(np.repeat(ends, piece_counts) - sequence_ids * window, window)
            - offsets
        )
        doc_indices = np.searchsorted(ids.bounds, piece_bounds[:-1], side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": piece_bounds[:-1] - ids.bounds[doc_indices],
                "length": np.diff(piece_bounds),
                "doc_tokens": ids.sizes[doc_indices],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "ids": Ragged(ids.values.astype(ID_TYPE), piece_bounds).to_arrow(),
            }
        )


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Pack related documents into sequences of `window` tokens, returning one row per document piece.

    A piece holds `length` token `ids` from position `start` of a document, placed at `offset` in `sequence_id`.

    Each window starts with a seed and is filled with the seed's top-ranked unused neighbors from the whole corpus. The
    neighbor that overflows is split, and its remainder seeds the next window. Partial windows left at the end are
    concatenated, so only the final sequence is short. A document's `doc_tokens` ids end with `end_id`, and each appears
    in exactly one piece.

    Every row is packed, including duplicates and rows with a null `doc_id`. Other columns are ignored. Null or empty
    text encodes as just `end_id`, and long text spans multiple sequences. Empty input produces no pieces. Initial seeds
    and tie-breaking follow `doc_id` order, so the result is independent of the partitioning of `docs`, `shard_rows` and
    the cluster.

    Every seed scores every unused document, so compute cost is quadratic in corpus size.
    """
    encoder = CachedBroadcast(docs.sparkSession, Encoder(tokenizer_file, end_id))
    with _eager_shuffle_cleanup(docs.sparkSession):
        documents = _analyze_documents(docs, encoder)
        placements, lengths = _build_chains(documents, window, min(shard_rows, 2**16))
    placed_docs = documents.select("number", "doc_id", "ids").join(
        broadcast_if_small(placements), "number"
    )
    return placed_docs.mapInArrow(
        partial(_split_at_window_boundaries, encoder, lengths, window), PIECES
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `window` and the `doc_ids` and `lengths` of its pieces.

    A null `doc_id` is kept as a null entry in `doc_ids`. Other columns are ignored, and empty input produces no rows.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
