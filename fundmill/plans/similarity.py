"""Group near-identical indices by correlation and select representative indices and funds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.columns import first_matching_label
from fundmill.operators.components import connected_components, with_group_size
from fundmill.operators.correlation import (
    NEAR_IDENTICAL,
    find_best_matches,
    build_adjacency_lists,
    find_spanning_links,
)
from fundmill.operators.ordering import with_position
from fundmill.operators.tiles import pack_series
from fundmill.operators.traversal import greedy_substitutes, hops_from_centre
from fundmill.plans.funds import cheapest_fund_per_group, live_funds_with_fees
from fundmill.plans.indices import current_closes
from fundmill.workspace import checkpoint

# Minimum number of return observations required for a ranking or a fitted model.
MIN_RETURNS = 20


def index_series(index_quotes: DataFrame) -> DataFrame:
    """Pack each index's current closes for the searches in `fundmill.operators.correlation`."""
    return pack_series(
        current_closes(index_quotes).selectExpr(
            "index_code AS key", "dt", "close AS value"
        )
    )


def build_index_groups(edges: DataFrame) -> DataFrame:
    """Label each linked `index_code` with its connected component's `group_id` (smallest code) and `group_size`."""
    return with_group_size(connected_components(edges)).withColumnRenamed(
        "vertex", "index_code"
    )


def related_groups(
    index_quotes: DataFrame, threshold: float = NEAR_IDENTICAL
) -> DataFrame:
    """Group near-identical indices without materialising every pair within a group."""
    return build_index_groups(
        find_spanning_links(index_series(index_quotes), [threshold])
    )


def linked_indices(edges: DataFrame) -> DataFrame:
    """Return the distinct index codes that are endpoints of `edges`."""
    return edges.selectExpr("explode(array(first, second)) AS index_code").distinct()


def exclude_indices(df: DataFrame, excluded: DataFrame) -> DataFrame:
    return df.join(excluded, "index_code", "left_anti").select(df.columns)


def quoted_codes(index_quotes: DataFrame) -> DataFrame:
    return index_quotes.select("index_code").where("index_code IS NOT NULL").distinct()


def unrelated_indices(index_quotes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the codes absent from `edges` with row numbers, including codes without a valid close."""
    return with_position(
        exclude_indices(quoted_codes(index_quotes), linked_indices(edges)),
        ["index_code"],
    )


def threshold_sweep(
    index_quotes: DataFrame, threshold_percents: Sequence[int]
) -> DataFrame:
    """Compute groups at several thresholds with one search and one connected components pass over all graphs."""
    edges = find_spanning_links(
        index_series(index_quotes), [percent / 100 for percent in threshold_percents]
    )
    group_cols = ["threshold_percent"]
    members = connected_components(
        edges.selectExpr("*", "int(rint(threshold * 100)) AS threshold_percent"),
        group_cols,
    )
    return with_group_size(members, group_cols).withColumnRenamed(
        "vertex", "index_code"
    )


def compute_hop_distances(
    index_quotes: DataFrame, threshold: float = NEAR_IDENTICAL
) -> DataFrame:
    """Return each linked index's hop distance from the highest-degree index in its group."""
    hops = hops_from_centre(
        build_adjacency_lists(index_series(index_quotes), threshold)
    )
    return hops.withColumnsRenamed({"vertex": "index_code", "centre": "centre_code"})


def select_distinct_indices(
    index_quotes: DataFrame, threshold: float = NEAR_IDENTICAL
) -> DataFrame:
    """Greedily select indices, longest history first, substituting an already selected neighbour where one exists."""
    series = checkpoint(index_series(index_quotes))
    vertices = series.selectExpr("key AS vertex", "bigint(size(days)) AS weight")
    return greedy_substitutes(
        vertices, build_adjacency_lists(series, threshold)
    ).selectExpr(
        "vertex AS index_code",
        "weight AS closes",
        "substitute = vertex AS kept",
        "substitute AS substitute_code",
    )


def nearest_indices(index_quotes: DataFrame, top_n: int) -> DataFrame:
    """Return each index's `top_n` nearest neighbours by Pearson correlation, with no minimum correlation."""
    matches = find_best_matches(index_series(index_quotes), top_n, MIN_RETURNS)
    return matches.withColumnsRenamed({"key": "index_code", "match": "neighbour_code"})


def compare_groups(old_groups: DataFrame, new_groups: DataFrame) -> DataFrame:
    """Compare two results of `related_groups`. Groups are the same if they have identical members."""

    def prefix_columns(groups: DataFrame, prefix: str) -> DataFrame:
        return groups.selectExpr(
            "index_code",
            f"group_id AS {prefix}_group_id",
            f"group_size AS {prefix}_size",
        )

    id_cols = ["old_group_id", "new_group_id"]
    members = prefix_columns(old_groups, "old").join(
        prefix_columns(new_groups, "new"), "index_code", "full"
    )
    overlaps = members.groupBy(*id_cols).agg(F.count("*").alias("overlap"))
    change = first_matching_label(
        {
            "joined": F.isnull("old_group_id"),
            "left": F.isnull("new_group_id"),
            "same": F.expr("overlap = old_size AND overlap = new_size"),
            "regrouped": F.lit(True),
        }
    )
    return members.join(overlaps, id_cols, "left").select(
        "index_code", *id_cols, change.alias("change")
    )


def representative_funds(
    groups: DataFrame, fund_feed: DataFrame, day: date
) -> DataFrame:
    """Return the cheapest live fund per `exposure`: a group of near-identical indices or an ungrouped index."""
    members = groups.selectExpr("index_code AS tracking", "group_id")
    funds = live_funds_with_fees(fund_feed, day).join(members, "tracking", "left")
    cheapest = cheapest_fund_per_group(
        funds.withColumn("exposure", F.coalesce("group_id", "tracking")), "exposure"
    )
    return cheapest.select("exposure", "code", "tracking", "fees", "candidates")
