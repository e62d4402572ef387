"""Standardised daily return vectors for each index, used as input to the factor and cluster models."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.numbers import is_positive
from fundmill.functions.statistics import has_variation
from fundmill.plans.indices import current_closes, with_daily_returns
from fundmill.plans.similarity import MIN_RETURNS
from fundmill.workspace import checkpoint


class ReturnVectors(NamedTuple):
    """Packed series (`key`, `days`, `values`) and the sorted union of their days. Missing days are implicitly 0."""

    series: DataFrame
    days: np.ndarray


def build_return_vectors(index_quotes: DataFrame) -> ReturnVectors:
    """Standardise each index's returns to z-scores, skipping indices with too few returns or zero variance."""
    series = checkpoint(
        with_daily_returns(current_closes(index_quotes))
        .selectExpr(
            "index_code AS key", "unix_date(dt) AS day", "daily_return AS value"
        )
        .where("value IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("collect_list(struct(day, value)) AS points"),
            F.expr("avg(value) AS mean"),
            F.when(has_variation("value"), F.stddev_pop("value")).alias("deviation"),
        )
        .where((F.size("points") >= MIN_RETURNS) & is_positive("deviation"))
        .selectExpr(
            "key",
            "points.day AS days",
            "transform(points.value, r -> (r - mean) / deviation) AS values",
        )
    )
    days = series.select(F.explode("days")).distinct().collect()
    return ReturnVectors(series, np.array(sorted(row[0] for row in days)))
