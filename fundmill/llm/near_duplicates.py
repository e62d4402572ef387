"""Cluster near-duplicate documents into connected components by Jaccard similarity, and keep one per component.

MinHash buckets are never self-joined to generate all pairs. Instead:

1. Documents with identical shingle sets are deduplicated, keeping the smallest `doc_id`.
2. Each bucket member is compared with the bucket's pivot, its smallest `doc_id`. This takes linear time and connects
   most near-duplicates.
3. Buckets that span multiple components are pruned to the members that overlap enough with others to form an edge.
   Each of those is compared with its smallest possible match, which connects texts that match on a common passage.
4. Members that are still in different components are compared in bounded-size tiles, which emit only the edges that
   merge components. A bucket's largest component is not compared with itself.

Every comparison checks the signatures first and then the full shingle sets. There are therefore no false positives,
and every pair that shares a bucket is compared, already connected, or proven to be below the threshold.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.crowds import find_link_candidates
from fundmill.llm.frames import (
    doc_id,
    filter_by_keys,
    deduplicate_by_key,
    apply_text_udf,
    aggregate_by_key,
    small_arrow_batches,
    sanitized_text,
)
from fundmill.llm.minhash import (
    PROFILE_SCHEMA,
    SHINGLE_TYPE,
    SKETCH_SCHEMA,
    MinHash,
    intersection_sizes,
)
from fundmill.llm.ragged import Ragged
from fundmill.llm.stars import connected_components
from fundmill.tasks import Batches, iter_rows
from fundmill.workspace import stage

# Approximate number of shingles on each side of a tile. Each document also adds a fixed overhead, which caps
# the number of short documents per tile.
BLOCK_SHINGLES = 1_000_000
SHINGLES_PER_DOCUMENT = 1_000


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to its `original`, the smallest `doc_id` with the same shingle set."""
    groups = aggregate_by_key(
        sketches,
        "fingerprint",
        F.min("doc_id").alias("original"),
        F.count("*").alias("size"),
    )
    joined = sketches.join(groups.where("size > 1"), "fingerprint")
    return joined.where("doc_id != original").select("doc_id", "original")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot members, with the bucket's `pivot` (its smallest `doc_id`) and `size`."""
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = aggregate_by_key(
        entries, "bucket", F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return entries.join(buckets.where("size > 1"), "bucket").where(
        F.col("doc_id") != F.col("pivot")
    )


def _build_profiles(docs: DataFrame, members: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute and stage signatures and shingle sets for documents that share a bucket.

    Shingle sets are larger than the source text, so they are recomputed and stored only for these documents.
    """
    candidate_ids = stage(
        members.select(F.explode(F.array("doc_id", "pivot"))).distinct()
    )
    candidates = filter_by_keys(docs, "doc_id", candidate_ids, "semi")
    profiled = candidates.select(
        "doc_id", apply_text_udf(minhash.profile, PROFILE_SCHEMA).alias("profile")
    )
    return stage(profiled.select("doc_id", "profile.*"))


def _join_both_endpoints(
    pairs: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    for side in ("low", "high"):
        pairs = pairs.join(
            lookup_df.select(
                F.col("doc_id").alias(side), F.col(column).alias(f"{side}_{column}")
            ),
            side,
        )
    return pairs


def _find_pivot_edges(
    members: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    min_agreement = minhash.min_agreement

    @F.arrow_udf("boolean")
    def signatures_agree(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = Ragged.from_arrow(left).values == Ragged.from_arrow(right).values
        return pa.array(matches.reshape(len(left), -1).sum(axis=1) >= min_agreement)

    @F.arrow_udf("boolean")
    def meets_jaccard_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        left_sets = Ragged.from_arrow(left, SHINGLE_TYPE)
        right_sets = Ragged.from_arrow(right, SHINGLE_TYPE)
        overlaps = np.concatenate(
            [intersection_sizes(a, [b]) for a, b in zip(left_sets, right_sets)]
        )
        return pa.array(minhash.is_link(overlaps, left_sets.sizes + right_sets.sizes))

    pairs = members.select(
        F.greatest("doc_id", "pivot").alias("high"),
        F.least("doc_id", "pivot").alias("low"),
    )
    pairs = pairs.where("high > low").distinct()
    candidates = _join_both_endpoints(pairs, profiles, "signature").where(
        signatures_agree("high_signature", "low_signature")
    )
    with_shingles = _join_both_endpoints(
        stage(candidates.select("high", "low")), profiles, "shingles"
    )
    return with_shingles.where(
        meets_jaccard_threshold("high_shingles", "low_shingles")
    ).select("high", "low")


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _prune_large_buckets(
    members: DataFrame, components: DataFrame, profiles: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the members that still need comparing, and the components updated with edges found during pruning.

    Pruning processes each document's shingle set once, whereas tiling needs a copy for each of the document's buckets.
    """
    labelled = _with_components(members, components)
    buckets = aggregate_by_key(
        labelled, "bucket", (F.min("component") < F.max("component")).alias("divided")
    )
    unresolved = stage(labelled.join(buckets.where("divided"), "bucket", "semi"))
    unresolved_profiles = (
        unresolved.select("doc_id", "component", "n_shingles")
        .distinct()
        .join(profiles, "doc_id")
    )
    candidates = stage(find_link_candidates(unresolved_profiles, minhash))
    remaining_members = filter_by_keys(
        unresolved.drop("component"), "doc_id", candidates.select("doc_id"), "semi"
    )
    return remaining_members, connected_components(
        components.union(_find_pivot_edges(candidates, profiles, minhash))
    )


def _assign_tiles(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Partition each multi-component bucket into a tile grid, with probe members on the rows and all on the columns.

    Probe members are those outside the largest component. `probes` is true for the tiles in a probe member's own row.
    """
    labelled = _with_components(members, components)
    weights = labelled.groupBy("bucket", "component").agg(
        F.sum(F.col("n_shingles") + SHINGLES_PER_DOCUMENT).alias("weight")
    )
    grids = aggregate_by_key(
        weights,
        "bucket",
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("height"),
        F.ceil(F.sum("weight") / block_shingles).alias("width"),
    )
    is_probe = F.col("component") != F.col("largest")
    width = F.col("width")
    row, column = (
        F.pmod(F.xxhash64("doc_id"), dimension) for dimension in ("height", "width")
    )
    column_tiles = F.sequence(column, F.col("height") * width - 1, width)
    row_tiles = F.when(
        is_probe, F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(F.array())
    return (
        labelled.join(grids.where("height > 0"), "bucket")
        .withColumn("tile", F.explode(F.array_union(column_tiles, row_tiles)))
        .select(
            "bucket",
            "tile",
            "doc_id",
            "component",
            (is_probe & (F.expr("tile DIV width") == row)).alias("probes"),
        )
    )


def _find_spanning_edges(
    tile: list[dict], minhash: MinHash, min_agreement: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the edges between a tile's probe members and members of other components."""
    components = np.array([member["component"] for member in tile])
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in tile), np.uint8
    ).reshape(len(tile), -1)
    shingle_sets = [np.frombuffer(member["shingles"], SHINGLE_TYPE) for member in tile]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for probe in (i for i, member in enumerate(tile) if member["probes"]):
        agreement = np.count_nonzero(signatures == signatures[probe], axis=1)
        candidates = np.flatnonzero(
            (agreement >= min_agreement) & (components != components[probe])
        )
        if candidates.size:
            overlaps = intersection_sizes(
                shingle_sets[probe],
                [shingle_sets[candidate] for candidate in candidates],
            )
            matches = candidates[
                minhash.is_link(overlaps, sizes[probe] + sizes[candidates])
            ]
            root, *merged_ids = sorted(
                {int(components[probe]), *components[matches].tolist()}
            )
            components[np.isin(components, merged_ids)] = root
            yield from ((merged_id, root) for merged_id in merged_ids)


def _links_in_tiles(
    tiles: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    min_agreement = minhash.min_agreement

    def find_partition_edges(batches: Batches) -> Batches:
        by_tile = groupby(
            iter_rows(batches), lambda member: (member["bucket"], member["tile"])
        )
        edges = (
            edge
            for _, tile in by_tile
            for edge in _find_spanning_edges(list(tile), minhash, min_agreement)
        )
        for edge_batch in batched(edges, 10_000):
            yield pa.record_batch(list(zip(*edge_batch)), names=["high", "low"])

    partitioned = tiles.join(profiles, "doc_id").repartition("bucket", "tile")
    return partitioned.sortWithinPartitions("bucket", "tile", "doc_id").mapInArrow(
        find_partition_edges, "high bigint, low bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    The output has one row per `doc_id`, with `n_shingles`, `component_id` (the smallest `doc_id` in the component) and
    `kept` (whether this is that document).

    Texts are split on ASCII whitespace, have A to Z lowercased, and are never truncated. A text that is null or has no
    words has no shingles and no edges. The similarity threshold is inclusive. Rows are deduplicated by `doc_id`,
    keeping the lexicographically greatest text, and rows with a null `doc_id` are dropped. Empty input returns no
    rows. Other columns are ignored regardless of their names.
    """
    docs = deduplicate_by_key(
        docs.select(doc_id(), "text").dropna(subset="doc_id"),
        "doc_id",
        sanitized_text(),
    )
    sketched = docs.select(
        "doc_id", apply_text_udf(minhash.sketch, SKETCH_SCHEMA).alias("sketch")
    )
    with small_arrow_batches(docs.sparkSession):
        sketches = stage(sketched.select("doc_id", "sketch.*"))
        non_empty = sketches.where("n_shingles > 0")
        exact_duplicates = stage(_find_exact_duplicates(non_empty))
        members = stage(
            _bucket_members(
                filter_by_keys(
                    non_empty, "doc_id", exact_duplicates.select("doc_id"), "anti"
                )
            )
        )
        profiles = _build_profiles(docs, members, minhash)

        components = connected_components(_find_pivot_edges(members, profiles, minhash))
        members, components = _prune_large_buckets(
            members.where("size > 2"), components, profiles, minhash
        )
        components = connected_components(
            components.union(
                _links_in_tiles(
                    _assign_tiles(members, components, block_shingles),
                    profiles,
                    minhash,
                )
            )
        )

    with_originals = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
        "high", F.coalesce("original", "doc_id")
    )
    component_id = F.coalesce("low", "high")
    return with_originals.join(components, "high", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all columns, per `near_duplicate_groups` component. All rows with a null `doc_id` are kept."""
    duplicate_ids = stage(
        near_duplicate_groups(docs, minhash).where(~F.col("kept")).select("doc_id")
    )
    return filter_by_keys(
        deduplicate_by_key(docs, "doc_id", sanitized_text()),
        "doc_id",
        duplicate_ids,
        "anti",
    )
