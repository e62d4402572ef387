"""Jobs that store index closes and find near-identical indices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmill.jobs.outputs import Outputs
from fundmill.operators.correlation import NEAR_IDENTICAL, linked_pairs
from fundmill.plans import indices, quality, similarity
from fundmill.plans.indices import QUOTE_KEY
from fundmill.sources.arrow_ipc import (
    arrow_columns,
    read_arrow,
    scan_arrow,
    write_arrow,
)
from fundmill.sources.landed import LandedTables
from fundmill.workspace import run_concurrently, stage

GROUP_SCHEMA = "index_code string, group_id string, group_size bigint"


def store_tracked_closes(
    tables: LandedTables, day: date, outputs: Outputs
) -> DataFrame:
    """Write the tracked indices' closes for `day` as Arrow files named by date."""
    closes = indices.tracked_closes_on(
        tables.sector_members, tables.fund_feed, tables.index_quotes, day
    )
    path = write_arrow(
        closes, outputs.root, f"tracked_index_closes-{day}", compression=None
    )
    return read_arrow(outputs.spark, path)


def store_tracked_history(tables: LandedTables, outputs: Outputs) -> DataFrame:
    """Write all closes of the tracked indices for `find_correlated_pairs`, and report indices with no closes."""
    listings = indices.listings_by_index(tables.sector_members, tables.fund_feed)
    history = indices.tracked_history(listings, tables.index_quotes)
    path = write_arrow(history, outputs.root, "tracked_index_history", QUOTE_KEY)
    quoted_indices = read_arrow(outputs.spark, path, "index_code string").distinct()
    unquoted_indices = similarity.exclude_indices(
        listings.select("index_code").distinct(), quoted_indices
    )
    outputs.report("tracked_indices_without_closes").replace(unquoted_indices)
    return read_arrow(outputs.spark, path)


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Read Arrow files with the columns `index_code` (or `index`), `dt` and `close`.

    If `row_id` is missing, it is derived from file order and position, so later records take precedence.
    """
    columns = arrow_columns(spark, path)
    schema = f"{'index_code' if 'index_code' in columns else 'index'} string, dt date, close double"
    if "row_id" in columns:
        quotes = stage(read_arrow(spark, path, f"row_id bigint, {schema}"))
    else:
        records, corrupt_files = scan_arrow(spark, path, schema)
        if corrupt := corrupt_files.first():
            raise OSError(f"Cannot read {corrupt.file}: {corrupt.reason}")
        quotes = records.selectExpr(
            "*", "shiftleft(file_number, 40) + position AS row_id"
        )
    return quotes.withColumnRenamed("index", "index_code").select(
        "row_id", *QUOTE_KEY, "close"
    )


def _report_duplicate_quotes(index_quotes: DataFrame, outputs: Outputs) -> DataFrame:
    return outputs.report("repeated_index_quotes").replace(
        quality.find_duplicate_keys(index_quotes, QUOTE_KEY)
    )


def find_correlated_pairs(
    index_quotes: DataFrame, outputs: Outputs, threshold: float = NEAR_IDENTICAL
) -> DataFrame:
    """Store the pairs of near-identical indices, and report duplicate quotes."""

    def store_pairs() -> DataFrame:
        return outputs.table("correlated_pairs").replace(
            linked_pairs(similarity.index_series(index_quotes), threshold)
        )

    return run_concurrently(
        outputs.spark,
        store_pairs,
        lambda: _report_duplicate_quotes(index_quotes, outputs),
    )[0]


def group_indices(
    index_quotes: DataFrame, outputs: Outputs, threshold: float = NEAR_IDENTICAL
) -> DataFrame:
    """Store the near-identical pairs, their groups and the ungrouped indices, computing correlations only once."""
    pairs = find_correlated_pairs(index_quotes, outputs, threshold)
    outputs.table("unrelated_indices").replace(
        similarity.unrelated_indices(index_quotes, pairs)
    )
    return outputs.table("index_groups").replace(similarity.build_index_groups(pairs))


def regroup_indices(
    index_quotes: DataFrame, outputs: Outputs, threshold: float = NEAR_IDENTICAL
) -> DataFrame:
    """Rebuild the stored groups from `index_quotes`, and return how each index's group changed.

    A new day of quotes changes the correlation of every pair, so the groups are fully recomputed.
    """
    table = outputs.table("index_groups", GROUP_SCHEMA)
    previous_groups = table.read()
    return similarity.compare_groups(
        previous_groups,
        table.replace(similarity.related_groups(index_quotes, threshold)),
    )


def store_close_matrix(index_quotes: DataFrame, outputs: Outputs) -> DataFrame:
    """Store the matrix of closes sorted by date, along with the index codes that label its columns."""
    rows, codes = indices.close_matrix(index_quotes)
    return run_concurrently(
        outputs.spark,
        lambda: outputs.table("close_matrix/rows").replace(rows.orderBy("dt")),
        lambda: outputs.table("close_matrix/codes").replace(codes),
        lambda: _report_duplicate_quotes(index_quotes, outputs),
    )[0]
