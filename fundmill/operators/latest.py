"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the full row with the highest `order_cols` for each key, followed by any `extra_aggs`.

    `order_cols` must be non-null and, except for exact duplicates, unique within a key. Uses an aggregate
    rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = df.groupBy(*key_cols)
    if len(order_cols) == 1:
        # One aggregate per column preserves hash aggregation and allows column pruning at the scan.
        return grouped.agg(
            *(
                F.expr(f"max_by({name}, {order_cols[0]}) AS {name}")
                for name in value_cols
            ),
            *extra_aggs,
        )
    latest_df = grouped.agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("winner"),
        *extra_aggs,
    )
    return latest_df.select(
        ["winner.*" if name == "winner" else name for name in latest_df.columns]
    )
