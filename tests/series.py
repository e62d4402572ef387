"""Synthetic price series with known families of correlated series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundmill.operators.tiles import pack_series


def generate_random_walks(
    families: int, members: int, days: int, noise: float, gaps: float, market: float = 0
) -> np.ndarray:
    """Return one row of closing prices per series, ordered by family. Each value is NaN with probability `gaps`."""
    rng = np.random.default_rng(0)
    base_returns = np.repeat(
        rng.normal(size=(families, days)) + market * rng.normal(size=days),
        members,
        axis=0,
    )
    closes = 100 * np.cumprod(
        1 + 0.01 * (base_returns + noise * rng.normal(size=base_returns.shape)), axis=1
    )
    return np.where(rng.random(closes.shape) < gaps, np.nan, closes)


def points(spark: SparkSession, closes: np.ndarray) -> DataFrame:
    keys, days = np.nonzero(~np.isnan(closes))
    columns = {
        "key": keys,
        "dt": np.datetime64("2024-01-01") + days,
        "value": closes[keys, days],
    }
    return spark.createDataFrame(pa.table(columns))


def packed(spark: SparkSession, closes: np.ndarray) -> DataFrame:
    return pack_series(points(spark, closes))


def create_quotes_df(spark: SparkSession, closes: np.ndarray) -> DataFrame:
    return points(spark, closes).selectExpr(
        "0L AS row_id", "lpad(key, 4, '0') AS index_code", "dt", "value AS close"
    )
