"""Jobs that store review tables, research tables and fitted models."""

import logging

from pyspark.sql import DataFrame

from fundmill.jobs.outputs import Outputs
from fundmill.models import anomalies, categories
from fundmill.operators.calendar import TradingCalendar
from fundmill.plans import backtest, performance, quality, reconcile, universe
from fundmill.schemas import BAR_KEY
from fundmill.sources.files import Folder
from fundmill.sources.landed import LandedTables
from fundmill.sources.versions import new_version
from fundmill.workspace import checkpoint, run_concurrently, stage

logger = logging.getLogger(__name__)


def store_reconcile_breaks(tables: LandedTables, outputs: Outputs) -> DataFrame:
    """Store the fund-day rows dropped by reconciliation, for manual review."""
    breaks = reconcile.reconcile_breaks(tables.vendor_bars, tables.primary_bars)
    return outputs.report("reconcile_breaks").replace(breaks)


def quarantine_vendor_bars(tables: LandedTables, outputs: Outputs) -> DataFrame:
    """Quarantine raw lines that cannot be converted to bars, and return one row per line and invalid field."""
    quarantined = outputs.quarantine("vendor_bars").replace(
        quality.find_invalid_vendor_rows(tables.vendor_bars)
    )
    return quarantined.selectExpr("row_id", "explode(fields) AS field", "file_name")


def store_fund_day_panel(tables: LandedTables, outputs: Outputs) -> DataFrame:
    """Store the fund-day research panel, partitioned by year and sorted by fund and day."""
    panel = performance.fund_day_panel(
        tables.primary_bars,
        tables.fund_feed,
        tables.series_responses,
        tables.index_quotes,
    )
    return outputs.table("fund_day_panel").replace_by_year(panel, BAR_KEY)


def run_momentum_backtest(
    tables: LandedTables,
    outputs: Outputs,
    lookback_months: int = backtest.LOOKBACK_MONTHS,
    portfolios: int = backtest.PORTFOLIOS,
) -> DataFrame:
    """Store monthly portfolios ranked by past return as `momentum_members`, and their returns as `momentum_returns`."""
    calendar = TradingCalendar(tables.trading_days)
    active = universe.active_history(tables.sector_members, tables.fund_feed, calendar)
    eligible = backtest.month_end_universe(active, calendar)
    values = stage(backtest.month_end_values(tables.primary_bars))
    members = backtest.portfolio_members(values, eligible, lookback_months, portfolios)
    stored_members = outputs.table("momentum_members").replace(members)
    return outputs.table("momentum_returns").replace(
        backtest.portfolio_returns(stored_members)
    )


def classify_funds(tables: LandedTables, outputs: Outputs) -> DataFrame:
    """Fit and store the category model, store its predictions, and report its accuracy on held-out funds."""
    features = checkpoint(
        categories.build_fund_features(tables.vendor_bars, tables.fund_feed)
    )
    model = categories.fit(features)

    def store_model() -> None:
        if model is not None:
            with new_version(
                Folder(outputs.spark, outputs.path("category_model"))
            ) as version:
                model.save(version.uri)

    def store_predictions() -> DataFrame:
        predictions = outputs.table("fund_categories").replace(
            categories.predict(model, features)
        )
        accuracy = outputs.report("category_accuracy").replace(
            categories.held_out_accuracy(predictions)
        )
        logger.info("Category model on held-out funds: %s", accuracy.first().asDict())
        return predictions

    return run_concurrently(outputs.spark, store_predictions, store_model)[0]


def score_bars(tables: LandedTables, outputs: Outputs) -> DataFrame:
    """Fit and store a baseline profile per fund, and compute anomaly scores for bars that pass rule-based checks."""
    measures = stage(
        anomalies.compute_bar_measures(tables.primary_bars, tables.vendor_bars)
    )
    profiles = outputs.table("fund_profiles").replace(anomalies.fit_profiles(measures))
    return anomalies.score(measures, profiles)
