"""Exact top-k integer inner product search using M-trees.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors are spread across shards. Each
shard becomes one tree, stored as one row. Queries are broadcast in bounded blocks to avoid shuffling the trees, and
Spark merges the partial top-k results. Vectors with norms large enough to overflow a 64-bit inner product are stored
outside the tree and scored with arbitrary-precision integers.
"""

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.llm.frames import deduplicate_by_key
from fundmill.llm.mtree import NO_PAGE, NO_SCORE, PAGE_ENTRIES, MTree, Neighbours
from fundmill.tasks import Batches, arrow_schema, iter_rows, iter_sorted_groups
from fundmill.workspace import scratch_folder, stage

SCALE = 1024

# The inner product of any two vectors below this squared norm fits in int64.
INT64_SAFE_SQUARED_NORM = 2.0**62

# Large enough for the inner product of any two vectors of doubles.
WIDE_SCORE_BYTES = 264

# Target number of components per shard or query block. Each vector counts as at least `MIN_DIMENSIONS` components.
SHARD_COMPONENTS = 2**20
BLOCK_COMPONENTS = 2**20
MIN_DIMENSIONS = 64

SHARDS_PER_TASK = 8
QUERY_BATCH_SIZE = 128

TREES_SCHEMA = "tree binary, long_vectors binary"

# On int64 overflow, `score` is null, `overflow` holds its sign, and `wide` holds an order-preserving binary encoding.
HITS_SCHEMA = "query_id bigint, vec_id bigint, overflow int, score bigint, wide binary"


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return `vec_id` and a `vector` holding `floor(scale * x)` for each component `x` of `embedding`.

    The integers are stored as doubles, which is exact at any magnitude. Rows are dropped if the id or vector is null,
    or if a scaled component is null or non-finite. Rows are deduplicated by id, keeping the greatest vector in array
    order. Other columns are ignored.
    """

    def floor_as_double(x: Column) -> Column:
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)

    vector = F.transform(
        "embedding", lambda x: floor_as_double(x.cast("double") * scale)
    )
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
    # The comparison with infinity also filters out null and NaN.
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )
    return deduplicate_by_key(stage(valid_vectors), "vec_id", F.col("vector"))


def _assign_hash_partitions(
    vectors: DataFrame, target_components: int
) -> tuple[DataFrame, int]:
    """Return `vectors` with a `part` column for hash partitions of about `target_components`, and the partition count."""
    total_components = vectors.agg(
        F.sum(F.greatest(F.size("vector"), F.lit(MIN_DIMENSIONS)))
    ).first()[0]
    n_parts = math.ceil((total_components or 1) / target_components)
    return (
        vectors.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), n_parts).cast("int").alias("part"),
        ),
        n_parts,
    )


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate `matrix` to `width` columns. Unmatched components do not affect an inner product."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def split(cls, table: pa.Table) -> tuple["_Vectors", "_Vectors"]:
        """Split into overflow-safe vectors (int64) and large-norm vectors (double), zero-padded to the same width."""
        ids = table["vec_id"].to_numpy()
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        matrix = np.zeros((len(table), sizes.max(initial=0)))
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        is_safe = (
            np.square(matrix.clip(-(2.0**32), 2.0**32)).sum(axis=1)
            < INT64_SAFE_SQUARED_NORM
        )
        return cls(ids[is_safe], matrix[is_safe].astype(np.int64)), cls(
            ids[~is_safe], matrix[~is_safe]
        )


def _serialize_arrays(arrays: MTree | _Vectors) -> bytes:
    np.savez(buffer := io.BytesIO(), **vars(arrays))
    return buffer.getvalue()


@dataclass(frozen=True)
class VectorIndex:
    trees: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    page_entries: int = PAGE_ENTRIES,
    shard_components: int = SHARD_COMPONENTS,
) -> VectorIndex:
    """Build a reusable index over the output of `quantise`, with at most `page_entries` entries per page."""
    schema = arrow_schema(TREES_SCHEMA)

    def build_trees(batches: Batches) -> Batches:
        for _, shard in iter_sorted_groups(batches, "part"):
            safe, large = _Vectors.split(pa.Table.from_batches(shard))
            tree = (
                _serialize_arrays(MTree.bulk_load(safe.ids, safe.matrix, page_entries))
                if len(safe.ids)
                else None
            )
            yield pa.record_batch([[tree], [_serialize_arrays(large)]], schema=schema)

    sharded, n_shards = _assign_hash_partitions(vectors, shard_components)
    n_tasks = max(
        math.ceil(n_shards / SHARDS_PER_TASK),
        min(n_shards, vectors.sparkSession.sparkContext.defaultParallelism),
    )
    partitioned = sharded.repartitionById(n_tasks, "part").sortWithinPartitions(
        "part", "vec_id"
    )
    return VectorIndex(
        stage(partitioned.mapInArrow(build_trees, TREES_SCHEMA)), n_shards
    )


def _brute_force_hits(
    queries: _Vectors, candidates: _Vectors, k: int, skip_own_id: bool
) -> Iterator[tuple]:
    """Yield each query's top `k` hits as `HITS_SCHEMA` rows, scoring all pairs with arbitrary-precision integers."""
    if not (len(queries.ids) and len(candidates.ids)):
        return
    to_python_int = np.frompyfunc(int, 1, 1)
    matrix = to_python_int(_pad_or_truncate(candidates.matrix, queries.matrix.shape[1]))
    for query_id, query in zip(queries.ids.tolist(), queries.matrix):
        scored = zip(-(matrix @ to_python_int(query)), candidates.ids.tolist())
        for neg_score, vec_id in heapq.nsmallest(
            k, (hit for hit in scored if not skip_own_id or hit[1] != query_id)
        ):
            if -(2**63) <= (score := -neg_score) < 2**63:
                yield query_id, vec_id, 0, score, None
            else:
                yield query_id, vec_id, 1 if score > 0 else -1, None, score.to_bytes(
                    WIDE_SCORE_BYTES, signed=True
                )


def _search_trees(
    block: Broadcast, k: int, skip_own_id: bool, schema: pa.Schema, batches: Batches
) -> Batches:
    """Search a partition's trees for a block of queries, using each query's running top-k to prune later trees."""
    safe_queries, large_queries = _Vectors.split(block.value)
    query_slices = [
        slice(start, start + QUERY_BATCH_SIZE)
        for start in range(0, len(safe_queries.ids), QUERY_BATCH_SIZE)
    ]
    top_k = [Neighbours.none(len(safe_queries.ids[rows]), k) for rows in query_slices]
    for shard in iter_rows(batches):
        large_vectors = _Vectors(**np.load(io.BytesIO(shard["long_vectors"])))
        brute_force_pairs = [
            (safe_queries, large_vectors),
            (large_queries, large_vectors),
        ]
        if shard["tree"]:
            tree = MTree(**np.load(io.BytesIO(shard["tree"])))
            query_matrix, is_leaf = (
                _pad_or_truncate(safe_queries.matrix, tree.vector.shape[1]),
                tree.child == NO_PAGE,
            )
            top_k = [
                tree.search(
                    safe_queries.ids[rows], query_matrix[rows], k, skip_own_id, best
                )
                for rows, best in zip(query_slices, top_k)
            ]
            brute_force_pairs.append(
                (large_queries, _Vectors(tree.vec_id[is_leaf], tree.vector[is_leaf]))
            )
        if hits := [
            hit
            for pair in brute_force_pairs
            for hit in _brute_force_hits(*pair, k, skip_own_id)
        ]:
            yield pa.record_batch(list(zip(*hits)), schema=schema)
    for rows, best in zip(query_slices, top_k):
        query_idx, rank = np.nonzero(best.scores != NO_SCORE)
        columns = (
            safe_queries.ids[rows][query_idx],
            best.ids[query_idx, rank],
            np.zeros(len(rank), np.int32),
        )
        yield pa.record_batch(
            [*columns, best.scores[query_idx, rank], pa.nulls(len(rank), pa.binary())],
            schema=schema,
        )


def search_top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top `k` matches per quantised query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Ties are broken by ascending `vec_id`. `skip_own_id` excludes the indexed vector with the same id as the query.
    Queries with fewer than `k` candidates return all of them, so an empty index yields no rows. Vectors of different
    dimensions are zero-padded. A score that overflows int64 is ranked exactly but returned as null.
    """
    spark = queries.sparkSession
    schema = arrow_schema(HITS_SCHEMA)
    (query_blocks, n_blocks), hits_dir = _assign_hash_partitions(
        queries, block_components
    ), scratch_folder(spark)
    # Sort by block so that reading one block can skip the row groups of the others.
    staged_queries = stage(
        query_blocks.repartition("part").sortWithinPartitions("part")
    )
    for block_id in range(n_blocks):
        block = spark.sparkContext.broadcast(
            staged_queries.where(F.col("part") == block_id).toArrow()
        )
        hits = index.trees.mapInArrow(
            partial(_search_trees, block, k, skip_own_id, schema), HITS_SCHEMA
        )
        hits.write.mode("append").parquet(hits_dir)
        block.destroy()
    score_window = Window.partitionBy("query_id").orderBy(
        *map(F.desc, ("overflow", "score", "wide")), "vec_id"
    )
    ranked = (
        spark.read.schema(HITS_SCHEMA)
        .parquet(hits_dir)
        .withColumn("rank", F.row_number().over(score_window))
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
