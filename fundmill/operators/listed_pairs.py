"""Verify candidate pairs exactly, without materialising both full series in a row for each pair.

Each series is hashed to one block, where it is on the build side. It is also replicated as a probe row (`is_guest`)
once to each block that holds any of its partners. Tasks keep the build side in memory and stream the probe side.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.operators.correlation import pair_schema
from fundmill.operators.tiles import (
    MAX_BLOCK_POINTS,
    PATCH_SERIES,
    SeriesSet,
    build_pair_batch,
)
from fundmill.tasks import Batches, rebatched, iter_sorted_groups


def _links(
    probe_batch: pa.RecordBatch,
    build_side: pa.RecordBatch,
    threshold: float,
    min_observations: int,
) -> Iterator[dict]:
    """Yield the linked pairs between a few hundred probe series and their `partners` on the build side."""
    probe_idx = np.asarray(pc.list_parent_indices(probe_batch["partners"]))
    build_idx, inverse = np.unique(
        pc.index_in(pc.list_flatten(probe_batch["partners"]), build_side["key"]),
        return_inverse=True,
    )
    left = np.arange(len(probe_batch))
    probe_series = SeriesSet(probe_batch)
    for start in range(0, len(build_idx), PATCH_SERIES):
        right = build_idx[start : start + PATCH_SERIES]
        in_chunk = (inverse >= start) & (inverse < start + PATCH_SERIES)
        if pair_batch := build_pair_batch(
            left, right, probe_series, SeriesSet(build_side.take(right))
        ):
            rows = probe_idx[in_chunk]
            columns = inverse[in_chunk] - start
            with np.errstate(all="ignore"):
                coefficients = pair_batch.coefficients(rows, columns)
            is_linked = (
                np.minimum(coefficients.pearson, coefficients.spearman) > threshold
            ) & (coefficients.observations >= min_observations)
            keys = {
                "first": probe_batch["key"].take(rows[is_linked]),
                "second": build_side["key"].take(right[columns[is_linked]]),
            }
            yield keys | {
                name: values[is_linked]
                for name, values in coefficients._asdict().items()
            }


def filter_linked_pairs(
    series: DataFrame, candidates: DataFrame, threshold: float, min_observations: int
) -> DataFrame:
    """Return the linked pairs in `candidates`, whose `key` and `partner` refer to the materialised packed `series`."""
    num_points = series.agg(F.sum(F.size("values"))).first()[0] or 0
    num_blocks = max(
        math.ceil(num_points / MAX_BLOCK_POINTS),
        series.sparkSession.sparkContext.defaultParallelism,
    )

    def get_block_id(key_col: str) -> Column:
        return F.pmod(F.xxhash64(key_col), num_blocks).cast("int").alias("block")

    def verify_partition(batches: Batches) -> Batches:
        for is_probe, group_batches in iter_sorted_groups(batches, "is_guest"):
            if not is_probe:
                build_side = pa.concat_batches(group_batches)
                continue
            for probe_batch in rebatched(group_batches, PATCH_SERIES):
                yield from filter(
                    len,
                    map(
                        pa.record_batch,
                        _links(probe_batch, build_side, threshold, min_observations),
                    ),
                )

    grouped_candidates = candidates.repartition("key").groupBy(
        "key", get_block_id("partner")
    )
    # Force a sort-merge join: Spark cannot estimate the number of candidates, so broadcasting them is unsafe.
    probe_df = series.join(
        grouped_candidates.agg(F.collect_set("partner").alias("partners")).hint(
            "merge"
        ),
        "key",
    )
    combined_df = series.select("*", get_block_id("key")).unionByName(
        probe_df, allowMissingColumns=True
    )
    partitioned_df = combined_df.withColumn(
        "is_guest", F.isnotnull("partners")
    ).repartitionById(num_blocks, "block")
    links = partitioned_df.sortWithinPartitions("is_guest").mapInArrow(
        verify_partition, pair_schema(series)
    )
    return links.withColumns(
        {"first": F.least("first", "second"), "second": F.greatest("first", "second")}
    )
