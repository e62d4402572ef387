"""Tests for query plan properties that determine performance on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from fundmill.plans import reconcile
from fundmill.queries.catalog import discover_queries
from fundmill.schemas import PRIMARY_VALUES
from fundmill.workspace import stage
from tests.plans import physical_plan


@pytest.fixture
def plan_of(spark, sample_folder, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: physical_plan(
        discover_queries()[name].run(spark, sample_folder)
    )


def test_date_and_sector_filters_are_pushed_down(plan_of):
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan_of("quotes_on_date"))
    assert len(pushed_filters) == 2 and all(
        "EqualTo(dt,2025-02-21)" in filters for filters in pushed_filters
    )
    assert any(
        "EqualTo(sector_id,etf_non_money)" in filters for filters in pushed_filters
    )


def test_bar_deduplication_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<row_id:bigint,code:bigint,dt:date,volume:bigint>"
        in plan_of("idle_spells")
    )


def test_feed_comparison_shuffles_each_feed_once(plan_of):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#", plan_of("feed_agreement_by_day")
    )
    assert sorted(shuffle_keys) == ["code", "code", "dt"]


def test_top_funds_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_traded_funds"))


def test_reconciliation_distributes_hot_key_across_tasks(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 40)
    date_expr = "DATE'2025-02-21' AS dt"
    supplement_df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS code",
        date_expr,
        "1L AS close",
        "1D AS turnover",
        "1L AS netvalue",
    )
    primary_df = spark.range(600_000).selectExpr(
        "id AS code", date_expr, *(f"1L AS {name}" for name in PRIMARY_VALUES)
    )

    by_partition = reconcile.join_supplement_on_close(
        stage(primary_df), stage(supplement_df)
    ).groupBy(F.spark_partition_id())
    _, row_counts, hot_key_counts = zip(
        *by_partition.agg(F.count("turnover"), F.expr("count_if(code = 0)")).collect()
    )
    assert (sum(row_counts), sum(hot_key_counts)) == (600_000, 200_000) and max(
        hot_key_counts
    ) < 50_000
