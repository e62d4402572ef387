"""Compare every exact query with its SQL or row-by-row reference implementation on sample, hostile and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from fundmill.queries.catalog import discover_queries
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import assert_scalable, patch_writes_with_plan_checks

QUERIES = discover_queries()

# These queries have no exact expected result. They are tested in `test_estimates` and `test_models`.
APPROXIMATE_QUERIES = {
    "approx_premium_quantiles",
    "approx_traded_funds",
    "bar_anomaly_scores",
    "classify_unlabelled_funds",
    "index_clusters",
    "index_return_factors",
}


def check_query(spark: SparkSession, name: str, folder: str) -> None:
    query = QUERIES[name]
    result_df = query.run(spark, folder)
    assert_scalable(result_df)
    if query.sql:
        assert_matches_sql(result_df, query.sql, folder)
    else:
        assert_same_rows(result_df, getattr(brute_force, name)(folder))


@pytest.fixture(scope="module")
def checks(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks in a thread pool, since a single query on small tables leaves most cores idle."""
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_result
    )
    with pytest.MonkeyPatch.context() as patch:
        patch_writes_with_plan_checks(patch)
        pool = ThreadPoolExecutor(6)
        yield {
            (case["name"], case["tables"]): pool.submit(
                check_query,
                spark,
                case["name"],
                request.getfixturevalue(f"{case['tables']}_folder"),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - APPROXIMATE_QUERIES))
@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
def test_query_result(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_query_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name].run(spark, empty_folder).collect() == []
