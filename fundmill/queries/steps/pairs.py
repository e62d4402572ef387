"""Steps that derive correlation groups from closes. Steps with one row per pair and date pair each fund with its index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.operators import components, correlation
from fundmill.operators.correlation import NEAR_IDENTICAL
from fundmill.operators.returns import (
    aligned_returns,
    pair_coefficients,
    with_mean_ranks,
)
from fundmill.plans import similarity
from fundmill.plans.indices import current_closes
from fundmill.queries import sql
from fundmill.queries.performance import funds_beside_indices
from fundmill.sources.landed import LandedTables

FUND_AND_INDEX = ("code", "tracking")


def align_series_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fund's adjusted value to its tracked index's close by date."""
    return funds_beside_indices(LandedTables(spark, folder)).toDF(
        *FUND_AND_INDEX, "dt", "index_close", "fund_value"
    )


ALIGN_SERIES_PAIRS_SQL = f"SELECT code, tracking, dt, x AS index_close, y AS fund_value FROM {sql.FUNDS_JOINED_TO_INDICES}"


def pairwise_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and range of dates on which each fund and its index both have a close."""
    by_pair = funds_beside_indices(LandedTables(spark, folder)).groupBy(*FUND_AND_INDEX)
    return by_pair.agg(
        F.expr("count(*) AS shared_days"),
        F.expr("min(dt) AS first_dt"),
        F.expr("max(dt) AS last_dt"),
    )


PAIRWISE_COMPLETE_SQL = f"""
    SELECT code, tracking, count(*) AS shared_days, min(dt) AS first_dt, max(dt) AS last_dt
    FROM {sql.FUNDS_JOINED_TO_INDICES} GROUP BY code, tracking"""


def _ranked_returns(spark: SparkSession, folder: str) -> DataFrame:
    returns = aligned_returns(
        funds_beside_indices(LandedTables(spark, folder)), ["code"]
    )
    return with_mean_ranks(returns, ["code"])


def pair_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the returns of each fund and its index between consecutive shared dates."""
    returns = _ranked_returns(spark, folder)
    return returns.selectExpr(
        *FUND_AND_INDEX, "dt", "x_return AS index_return", "y_return AS fund_return"
    )


PAIR_RETURNS_SQL = f"""
    SELECT code, tracking, dt, x_return AS index_return, y_return AS fund_return FROM {sql.FUND_RETURNS}"""


def pair_average_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the returns of each fund and its index, assigning ties their average rank."""
    ranked_df = _ranked_returns(spark, folder)
    return ranked_df.selectExpr(
        *FUND_AND_INDEX, "dt", "x_rank AS index_rank", "y_rank AS fund_rank"
    )


PAIR_AVERAGE_RANKS_SQL = f"SELECT code, tracking, dt, x_rank AS index_rank, y_rank AS fund_rank FROM {sql.FUND_RETURNS}"


def _coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return pair_coefficients(_ranked_returns(spark, folder), FUND_AND_INDEX)


FUND_COEFFICIENTS = sql.coefficients(sql.FUND_RETURNS, "code, tracking")


def pair_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation between the returns of each fund and its index."""
    return _coefficients(spark, folder).drop("spearman")


PAIR_PEARSON_SQL = f"SELECT * EXCLUDE (spearman) FROM {FUND_COEFFICIENTS}"


def pair_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Spearman correlation between the returns of each fund and its index."""
    return _coefficients(spark, folder).drop("pearson")


PAIR_SPEARMAN_SQL = f"SELECT * EXCLUDE (pearson) FROM {FUND_COEFFICIENTS}"


def above_both_thresholds(
    spark: SparkSession, folder: str, threshold: float = NEAR_IDENTICAL
) -> DataFrame:
    """Return funds whose Pearson and Spearman correlations with their index both exceed `threshold`."""
    return _coefficients(spark, folder).where(
        (F.col("pearson") > threshold) & (F.col("spearman") > threshold)
    )


ABOVE_BOTH_THRESHOLDS_SQL = (
    f"SELECT * FROM {FUND_COEFFICIENTS} WHERE pearson > 0.91 AND spearman > 0.91"
)


def _links(spark: SparkSession, folder: str) -> DataFrame:
    series = similarity.index_series(LandedTables(spark, folder).index_quotes)
    return correlation.find_spanning_links(series, [NEAR_IDENTICAL])


def correlated_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return indices that are highly correlated with at least one other index."""
    return similarity.linked_indices(_links(spark, folder))


CORRELATED_MEMBERS_SQL = f"SELECT DISTINCT a AS index_code FROM {sql.bidirectional_edges(sql.CORRELATED_PAIRS)}"


def exclude_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current closes of indices that are not highly correlated with any other index."""
    closes = current_closes(LandedTables(spark, folder).index_quotes)
    return similarity.exclude_indices(closes, correlated_members(spark, folder))


EXCLUDE_MEMBERS_SQL = f"SELECT * FROM {sql.CLOSES} ANTI JOIN ({CORRELATED_MEMBERS_SQL}) USING (index_code)"


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each correlated index with the smallest code in its connected component."""
    return components.connected_components(_links(spark, folder)).withColumnRenamed(
        "vertex", "index_code"
    )


CONNECTED_COMPONENTS_SQL = f"SELECT index_code, group_id FROM {sql.CORRELATION_GROUPS}"
