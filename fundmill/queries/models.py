"""Queries that fit a model."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.jobs import research
from fundmill.jobs.outputs import Outputs
from fundmill.models import clusters, factors
from fundmill.models.vectors import build_return_vectors
from fundmill.sources.landed import LandedTables


def index_return_factors(
    spark: SparkSession, folder: str, num_factors: int = 3
) -> DataFrame:
    """Compute the common factors that explain the most variance in index returns, and each index's loadings."""
    return factors.compute_return_factors(
        build_return_vectors(LandedTables(spark, folder).index_quotes), num_factors
    )


def index_clusters(
    spark: SparkSession, folder: str, num_clusters: int = 8
) -> DataFrame:
    """Cluster all indices by the similarity of their returns."""
    return clusters.index_clusters(
        build_return_vectors(LandedTables(spark, folder).index_quotes), num_clusters
    )


def classify_unlabelled_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Predict fund categories from price, NAV and trading features to classify unlabelled funds."""
    return research.classify_funds(LandedTables(spark, folder), Outputs(spark))


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each bar that passes rule-based validation; high scores indicate anomalous price or volume."""
    return research.score_bars(LandedTables(spark, folder), Outputs(spark))
