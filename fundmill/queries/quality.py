"""Queries that report on the quality of the landed data."""

from pyspark.sql import DataFrame, SparkSession

from fundmill.functions.text import parse_delivery_number
from fundmill.jobs import bar_files, research
from fundmill.jobs.outputs import Outputs
from fundmill.operators.calendar import TradingCalendar
from fundmill.plans import quality, snapshots, universe
from fundmill.plans.bars import FIXED_POINT_FIELDS
from fundmill.queries import sql
from fundmill.sources.landed import LandedTables
from fundmill.sources.landing import land_files


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each supplement file for required columns and count its parseable rows."""
    return quality.audit_export_files(LandedTables(spark, folder).supplement_files)


def vendor_bar_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine vendor history rows that cannot be converted to fixed-point bars, reporting each invalid field."""
    return research.quarantine_vendor_bars(LandedTables(spark, folder), Outputs(spark))


_FIELD_VALIDITY_CHECKS = {"code": f"{sql.NUMBER} IS NOT NULL"} | {
    name: sql.fit(name) for name in FIXED_POINT_FIELDS
}

VENDOR_BAR_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT row_id, '{field}' AS field, file_name FROM vendor_bars WHERE NOT ({is_valid})"
    for field, is_valid in _FIELD_VALIDITY_CHECKS.items()
)


def vendor_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find close and NAV values restated by a later vendor export for the same fund and date."""
    return quality.find_restatements(LandedTables(spark, folder).vendor_bars)


VENDOR_RESTATEMENTS_SQL = " UNION ALL ".join(
    f"""(SELECT row_id, '{field}' AS field, code, dt, lag({sql.known(field)}) OVER w AS old_value,
                {sql.known(field)} AS new_value, landed_at
         FROM {sql.VENDOR_ROWS} WINDOW w AS (PARTITION BY code, dt ORDER BY row_id)
         QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value)"""
    for field in quality.RESTATED_FIELDS
)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in the vendor, primary and index feeds, and whether the duplicates conflict."""
    tables = LandedTables(spark, folder)
    return quality.duplicate_key_report(
        tables.vendor_bars, tables.primary_bars, tables.index_quotes
    )


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, {series} AS series, dt, count(*) AS copies,
               count(DISTINCT close) FILTER (NOT isnan(close)) AS distinct_closes, max(row_id) AS last_row_id
        FROM {table} WHERE series IS NOT NULL AND dt IS NOT NULL GROUP BY ALL HAVING copies > 1"""
    for feed, table, series in [
        ("vendor", "vendor_bars", "left(code, 6)"),
        ("primary", "primary_bars", "code::VARCHAR"),
        ("index", "index_quotes", "index_code"),
    ]
)


def archive_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find field-level mismatches between overlapping archived and landed primary bars."""
    tables = LandedTables(spark, folder)
    outputs = Outputs(spark)
    archive = bar_files.load_archive(
        land_files(tables.arrow_files, outputs.path("inbox"), "arrow"), outputs
    )
    conflicts = quality.find_archive_conflicts(archive, tables.primary_bars)
    return conflicts.withColumn(
        "file", parse_delivery_number("file")
    ).withColumnRenamed("file", "file_id")


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's first-delivery latency in trading days, to decide how long to accept late-arriving bars."""
    tables = LandedTables(spark, folder)
    return quality.delivery_delays(
        tables.vendor_bars, tables.primary_bars, TradingCalendar(tables.trading_days)
    )


DELIVERY_DELAYS_SQL = f"""
    WITH arrivals AS (
        SELECT feed, dt AS day, timezone('UTC', min(landed_at))::DATE AS arrived
        FROM (SELECT 'vendor' AS feed, code, dt, landed_at FROM {sql.VENDOR_ROWS}
              UNION ALL SELECT 'primary', code, dt, landed_at FROM {sql.PRIMARY_ROWS})
        GROUP BY feed, code, dt)
    SELECT feed, days_late, count(*) AS fund_days
    FROM (SELECT feed, (SELECT count(*) FROM trading_days WHERE dt <= arrived)
                       - (SELECT count(*) FROM trading_days WHERE dt <= day) AS days_late
          FROM arrivals)
    GROUP BY ALL"""


def bar_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find primary bars that violate key, price or trading activity validation rules."""
    return quality.find_rule_violations(LandedTables(spark, folder).primary_bars)


BAR_RULE_VIOLATIONS_SQL = """
    SELECT * FROM (
        SELECT row_id, unnest([
            CASE WHEN code IS NULL OR dt IS NULL THEN 'missing_key' END,
            CASE WHEN close IS NULL THEN 'missing_close' END,
            CASE WHEN preclose <= 0 OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'price_not_positive' END,
            CASE WHEN high < low THEN 'high_below_low' END,
            CASE WHEN low <= high AND (open < low OR open > high OR close < low OR close > high)
                 THEN 'outside_range' END,
            CASE WHEN (volume = 0 AND amount > 0) OR (amount = 0 AND volume > 0) THEN 'activity_mismatch' END
        ]) AS rule, code, dt FROM primary_bars)
    WHERE rule IS NOT NULL"""


def last_trade_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund's latest bar date per feed and its lag in trading days behind that feed's latest date."""
    tables = LandedTables(spark, folder)
    return quality.last_trade_dates(
        tables.vendor_bars, tables.primary_bars, TradingCalendar(tables.trading_days)
    )


LAST_TRADE_DATES_SQL = f"""
    SELECT *, (SELECT count(*) FROM trading_days WHERE dt > last_dt AND dt <= feed_last_dt) AS days_behind
    FROM (SELECT feed, code, max(dt) AS last_dt, max(max(dt)) OVER (PARTITION BY feed) AS feed_last_dt
          FROM (SELECT 'vendor' AS feed, code, dt FROM {sql.VENDOR_ROWS}
                UNION ALL SELECT 'primary', code, dt FROM {sql.PRIMARY_ROWS})
          GROUP BY feed, code)"""


def missing_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive missing trading days within each fund's primary history, as date ranges to backfill."""
    tables = LandedTables(spark, folder)
    return quality.find_missing_bar_gaps(
        tables.primary_bars, TradingCalendar(tables.trading_days)
    )


MISSING_BAR_GAPS_SQL = f"""
    WITH spans AS (SELECT code, min(dt) AS earliest, max(dt) AS latest FROM {sql.PRIMARY_ROWS} GROUP BY code),
    expected AS (SELECT code, dt, n FROM spans
                 JOIN (SELECT dt, row_number() OVER (ORDER BY dt) AS n FROM trading_days)
                 ON dt > earliest AND dt < latest),
    missed AS (SELECT code, dt, n - row_number() OVER (PARTITION BY code ORDER BY dt) AS run
               FROM expected ANTI JOIN primary_bars USING (code, dt))
    SELECT code, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS missing_days FROM missed GROUP BY code, run"""


def preclose_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars whose `preclose` differs from the previous close, indicating a distribution, split or data error."""
    tables = LandedTables(spark, folder)
    return quality.find_preclose_breaks(
        tables.primary_bars, TradingCalendar(tables.trading_days)
    )


PRECLOSE_BREAKS_SQL = f"""
    WITH bars AS (SELECT *, (SELECT max(t.dt) FROM trading_days t WHERE t.dt < b.dt) AS eve FROM {sql.PRIMARY_BARS} b)
    SELECT b.code, b.dt, b.preclose, e.close AS previous_close,
           CASE WHEN {sql.positive("b.adjfactor")} AND {sql.positive("e.adjfactor")}
                THEN b.adjfactor / e.adjfactor END AS factor_ratio,
           CASE WHEN factor_ratio IS NULL THEN 'unknown' WHEN b.adjfactor = e.adjfactor THEN 'unexplained'
                ELSE 'adjustment' END AS kind
    FROM bars b JOIN bars e ON e.code = b.code AND e.dt = b.eve WHERE b.preclose <> e.close"""


def bars_outside_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Report primary bars that belong to unknown funds or fall outside their fund's listing period."""
    tables = LandedTables(spark, folder)
    return quality.find_bars_outside_listing(tables.primary_bars, tables.fund_feed)


BARS_OUTSIDE_LISTING_SQL = f"""
    SELECT code, CASE WHEN text_code IS NULL THEN 'unknown_fund'
                      WHEN listdate IS NULL OR year(listdate) < 1901 THEN 'never_listed'
                      WHEN dt < listdate THEN 'before_listing'
                      WHEN maturitydate < dt THEN 'after_maturity' END AS reason,
           count(DISTINCT dt) AS bar_days, min(dt) AS first_dt, max(dt) AS last_dt
    FROM {sql.PRIMARY_ROWS} LEFT JOIN {sql.DEDUPLICATED_FUND_RECORDS} USING (code) WHERE reason IS NOT NULL GROUP BY ALL"""


def unquoted_active_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find active funds with no valid closing price for each downloaded date."""
    tables = LandedTables(spark, folder)
    active_funds = universe.active_by_list_date(tables.sector_members, tables.fund_feed)
    return snapshots.find_unquoted_funds(tables.snapshot_responses, active_funds)


UNQUOTED_ACTIVE_FUNDS_SQL = f"""
    SELECT dt, code, CASE WHEN bool_or(error_code <> 0) THEN 'request_failed'
                          WHEN count(error_code) > 0 THEN 'no_value' ELSE 'not_returned' END AS reason
    FROM {sql.ACTIVE_BY_DAY}
    LEFT JOIN (SELECT dt, error_code, len(codes) = len(close) AS even, unnest(codes) AS code, unnest(close) AS price
               FROM snapshot_responses) USING (dt, code)
    WHERE dt IN (SELECT dt FROM snapshot_responses)
    GROUP BY dt, code HAVING count(*) FILTER (error_code = 0 AND even AND isfinite(price)) = 0"""


def index_series_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each index series for gaps, duplicates and unchanged prices that distort correlations."""
    tables = LandedTables(spark, folder)
    return quality.index_series_quality(
        tables.index_quotes, TradingCalendar(tables.trading_days)
    )


INDEX_SERIES_QUALITY_SQL = f"""
    SELECT index_code, quote_rows, closes, first_dt, last_dt,
           (SELECT count(*) FROM trading_days WHERE dt BETWEEN first_dt AND last_dt) - on_open_days AS missing_days,
           unchanged_closes, nonpositive_closes, is_flat
    FROM (SELECT index_code, quote_rows, count(close) AS closes, min(dt) AS first_dt, max(dt) AS last_dt,
                 count(*) FILTER (is_open) AS on_open_days, count(*) FILTER (close = previous) AS unchanged_closes,
                 count(*) FILTER (close <= 0) AS nonpositive_closes,
                 closes >= 2 AND count(DISTINCT close) = 1 AS is_flat
          FROM (SELECT index_code, count(*) AS quote_rows FROM index_quotes WHERE index_code IS NOT NULL GROUP BY 1)
          LEFT JOIN (SELECT *, lag(close) OVER (PARTITION BY index_code ORDER BY dt) AS previous,
                            dt IN (SELECT dt FROM trading_days) AS is_open
                     FROM {sql.CLOSES}) USING (index_code)
          GROUP BY index_code, quote_rows)"""
