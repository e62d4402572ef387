"""Prune link candidates among many similar documents, such as pages that share boilerplate, without generating pairs.

Uses prefix filtering (Xiao et al., 2008). With shingles sorted rarest first, the position of two documents' first
common shingle gives an upper bound on their intersection. The bound is exact and needs only per-shingle counts.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.llm.frames import aggregate_by_key
from fundmill.llm.minhash import MinHash
from fundmill.llm.ragged import Ragged
from fundmill.workspace import stage


def _to_list_array(sets: pa.Array) -> pa.Array:
    shingles = Ragged.from_arrow(sets, "<i8")
    return pa.ListArray.from_arrays(shingles.bounds, shingles.values)


def _filter_cross_component_shingles(
    postings: DataFrame, agg_expr: Column
) -> DataFrame:
    """Keep the `postings` whose shingle also occurs in another component, adding `agg_expr` computed per shingle."""
    stats = aggregate_by_key(
        postings,
        "shingle",
        agg_expr,
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    return postings.join(stats.where("crosses").drop("crosses"), "shingle")


def find_link_candidates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each `doc_id` that may link to another component of `docs`, with its smallest candidate match as `pivot`.

    `docs` has one row per `doc_id`, with its `component`, `n_shingles` and `shingles`. Both endpoints of every
    cross-component link are returned. A document that is smaller than all its candidate matches is its own pivot.
    """
    shingle = F.explode(F.arrow_udf(_to_list_array, "array<bigint>")("shingles")).alias(
        "shingle"
    )
    postings = docs.select("doc_id", "component", "n_shingles", shingle)
    shared = _filter_cross_component_shingles(postings, F.count("*").alias("holders"))

    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    )
    max_overlap = F.col("at_most")
    size = F.col("n_shingles")
    bounded = shared.withColumn("at_most", suffix_length.cast("bigint")).drop("holders")
    # In the best case, the other document contains only the shared shingles.
    prefixes = stage(bounded.where(minhash.is_link(max_overlap, size + max_overlap)))
    return (
        _filter_cross_component_shingles(
            prefixes, F.min(F.struct("n_shingles", "doc_id")).alias("smallest")
        )
        .where(minhash.is_link(max_overlap, size + F.col("smallest.n_shingles")))
        .groupBy("doc_id")
        .agg(F.min("smallest")["doc_id"].alias("pivot"))
    )
