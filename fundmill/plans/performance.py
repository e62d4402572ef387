"""Fund performance metrics, both absolute and relative to indices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.columns import first_matching_label
from fundmill.functions.numbers import SCALE, is_positive
from fundmill.functions.statistics import pearson, relative_change
from fundmill.functions.text import fund_number
from fundmill.operators.correlation import (
    NEAR_IDENTICAL,
    find_best_matches,
    linked_pairs,
)
from fundmill.operators.returns import aligned_returns
from fundmill.operators.tiles import pack_series
from fundmill.plans.bars import current_primary_bars
from fundmill.plans.funds import deduplicate_fund_records
from fundmill.plans.indices import current_closes, current_quotes
from fundmill.plans.similarity import MIN_RETURNS
from fundmill.plans.units import current_units
from fundmill.schemas import BAR_KEY

# No fund pays out a third of its value at once, so a factor that rises this much means a split.
MIN_SPLIT_RATIO = 1.5

# The smallest common split is 11-for-10, so an increase clearly below that ratio is a payout.
MAX_PAYOUT_RATIO = 1.09


def effective_adjustment_factor() -> Column:
    """Return a window expression that forward-fills each fund's last valid `adjfactor`, defaulting to 1."""
    cumulative_window = (
        Window.partitionBy("code")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_factor = F.when(is_positive("adjfactor"), F.col("adjfactor"))
    return F.coalesce(
        F.last(valid_factor, ignorenulls=True).over(cumulative_window), F.lit(1.0)
    )


def adjusted_returns(primary_bars: DataFrame) -> DataFrame:
    """Compute each fund's close adjusted for payouts and splits, with its daily return and drawdown."""
    fund_window = Window.partitionBy("code").orderBy("dt")
    cumulative_window = fund_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        current_primary_bars(primary_bars)
        .where("close > 0")
        .withColumn("factor", effective_adjustment_factor())
        .withColumn("adjusted_close", F.col("close") * F.col("factor") / SCALE)
        .withColumns(
            {
                "previous": F.lag("adjusted_close").over(fund_window),
                "peak": F.max("adjusted_close").over(cumulative_window),
            }
        )
        .select(
            *BAR_KEY,
            "factor",
            "adjusted_close",
            relative_change("adjusted_close", "previous").alias("daily_return"),
            F.expr("try_divide(peak - adjusted_close, peak) AS drawdown"),
        )
    )


def corporate_actions(
    primary_bars: DataFrame,
    max_payout_ratio: float = MAX_PAYOUT_RATIO,
    min_split_ratio: float = MIN_SPLIT_RATIO,
) -> DataFrame:
    """Classify each change in a fund's adjustment factor as a `payout`, a `split` or a `merger` (reverse split).

    A payout lowers the price by the amount paid, so the payout per unit is derived from the factor ratio.
    Between the two thresholds, a large payout looks like a small split, so the change is `doubtful` with no amount.
    """
    fund_window = Window.partitionBy("code").orderBy("dt")
    ratio = F.col("factor_ratio")
    kind = first_matching_label(
        {
            "merger": ratio < 1,
            "payout": ratio <= max_payout_ratio,
            "split": ratio >= min_split_ratio,
        }
    )
    return (
        current_primary_bars(primary_bars)
        .where((F.col("close") > 0) & is_positive("adjfactor"))
        .withColumn(
            "before", F.lag(F.struct("dt", "close", "adjfactor")).over(fund_window)
        )
        .where("adjfactor != before.adjfactor")
        .withColumn("factor_ratio", F.expr("adjfactor / before.adjfactor"))
        .withColumn("kind", kind.otherwise("doubtful"))
        .selectExpr(
            *BAR_KEY,
            "before.dt AS previous_dt",
            "kind",
            "factor_ratio",
            f"IF(kind = 'payout', before.close * (1 - 1 / factor_ratio) / {SCALE}, NULL) AS payout_per_unit",
        )
    )


def fund_values(primary_bars: DataFrame) -> DataFrame:
    """Return the adjusted `value` of each current bar with a valid close and factor, without forward-filling."""
    values = (
        current_primary_bars(primary_bars)
        .where("close > 0")
        .selectExpr(*BAR_KEY, "close * adjfactor AS value")
    )
    return values.where(is_positive("value"))


def _tracking_fund_values(primary_bars: DataFrame, fund_feed: DataFrame) -> DataFrame:
    index_lookup = (
        deduplicate_fund_records(fund_feed)
        .select("code", "tracking")
        .where("tracking IS NOT NULL")
    )
    return fund_values(primary_bars).join(index_lookup, "code")


def _index_values(index_quotes: DataFrame) -> DataFrame:
    return current_closes(index_quotes).where("close > 0")


def join_funds_to_indices(
    primary_bars: DataFrame, fund_feed: DataFrame, index_quotes: DataFrame
) -> DataFrame:
    """Join each fund's value `y` to the close `x` of its `tracking` index on their common dates.

    Including the date in the join key avoids skew from indices that many funds track.
    """
    closes = _index_values(index_quotes).selectExpr(
        "index_code AS tracking", "dt", "close AS x"
    )
    aligned = _tracking_fund_values(primary_bars, fund_feed).join(
        closes, ["tracking", "dt"]
    )
    return aligned.selectExpr("code", "tracking", "dt", "x", "value AS y")


def tracking_error(aligned: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of daily excess returns per fund from `join_funds_to_indices` output."""
    return (
        aligned_returns(aligned, ["code"])
        .groupBy("code", "tracking")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("avg(y_return - x_return) AS tracking_difference"),
            F.expr("stddev_samp(y_return - x_return) AS tracking_error"),
        )
        .where("observations >= 2")
    )


def fit_index_regression(aligned: DataFrame) -> DataFrame:
    """Fit an OLS regression of fund returns on index returns per fund from `join_funds_to_indices` output."""
    return (
        aligned_returns(aligned, ["code"])
        .groupBy("code", "tracking")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("regr_intercept(y_return, x_return) AS alpha"),
            F.expr("regr_slope(y_return, x_return) AS beta"),
            F.pow(pearson("x_return", "y_return"), 2).alias("r_squared"),
        )
        .where(f"observations >= {MIN_RETURNS} AND r_squared IS NOT NULL")
    )


def find_interchangeable_funds(
    primary_bars: DataFrame, fund_feed: DataFrame, threshold: float = NEAR_IDENTICAL
) -> DataFrame:
    """Find pairs of funds that track the same index and have nearly identical adjusted returns."""
    values = _tracking_fund_values(primary_bars, fund_feed).withColumnRenamed(
        "code", "key"
    )
    pairs = linked_pairs(pack_series(values, ["tracking"]), threshold, by=["tracking"])
    return pairs.selectExpr(
        "first AS first_code",
        "second AS second_code",
        "tracking",
        "observations",
        "pearson",
        "spearman",
    )


def infer_tracked_indices(
    primary_bars: DataFrame, fund_feed: DataFrame, index_quotes: DataFrame
) -> DataFrame:
    """For each fund with no tracked index on record, find the index most correlated with its returns."""
    mapped_codes = (
        fund_feed.where("tracking IS NOT NULL")
        .select(fund_number("code").alias("code"))
        .distinct()
    )
    funds = (
        fund_values(primary_bars)
        .join(mapped_codes, "code", "left_anti")
        .selectExpr("string(code) AS key", "dt", "value")
    )
    indices = _index_values(index_quotes).selectExpr(
        "index_code AS key", "dt", "close AS value"
    )
    matches = find_best_matches(
        pack_series(funds), 1, MIN_RETURNS, candidates=pack_series(indices)
    )
    return matches.selectExpr(
        "bigint(key) AS code", "match AS index_code", "observations", "pearson"
    )


def fund_day_panel(
    primary_bars: DataFrame,
    fund_feed: DataFrame,
    series_responses: DataFrame,
    index_quotes: DataFrame,
) -> DataFrame:
    """Enrich each current bar with the fund name, tracked index, index close and latest known units outstanding."""
    bars = current_primary_bars(primary_bars).select(*BAR_KEY, "close", "volume")
    units = current_units(series_responses).select(
        *BAR_KEY, F.struct("float_unit", "dt").alias("reported")
    )
    # As-of lookup without a range join: union units and bars, then forward-fill per fund. Units sort first on a date.
    as_of_window = (
        Window.partitionBy("code")
        .orderBy("dt", F.isnull("reported"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    closes = current_quotes(index_quotes).selectExpr(
        "index_code AS tracking", "dt", "close AS index_close"
    )
    return (
        bars.unionByName(units, allowMissingColumns=True)
        .withColumn("units", F.last("reported", ignorenulls=True).over(as_of_window))
        .where("reported IS NULL")
        .join(
            deduplicate_fund_records(fund_feed).select("code", "name", "tracking"),
            "code",
            "left",
        )
        .join(closes, ["tracking", "dt"], "left")
        .selectExpr(
            *BAR_KEY,
            "close",
            "volume",
            "name",
            "tracking",
            "index_close",
            "units.float_unit",
            "units.dt AS units_dt",
        )
    )
