"""Shared DuckDB SQL fragments, written for clarity and correctness rather than performance."""

from collections.abc import Callable, Iterable

from fundmill.functions.funds import CATEGORIES, MONEY_MARKET_LABEL
from fundmill.queries.defaults import AS_OF, FIRST_LOAD_END
from fundmill.schemas import PRICES, SNAPSHOT_NUMBERS

DAY = f"DATE '{AS_OF}'"
IN_FIRST_LOAD = f"epoch(landed_at) < {FIRST_LOAD_END.timestamp()}"
NOT_MONEY_MARKET = f"type <> '{MONEY_MARKET_LABEL}'"
CATEGORY = (
    "CASE type "
    + " ".join(f"WHEN '{label}' THEN '{name}'" for label, name in CATEGORIES.items())
    + " END"
)
NUMBER = "CASE WHEN regexp_matches(code, '^[0-9]{6}') THEN try_cast(left(code, 6) AS BIGINT) END"


def known(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def positive(value: str) -> str:
    return f"(isfinite({value}) AND {value} > 0)"


def scaled(value: str) -> str:
    return f"round({known(value)} * 10000)"


def fixed(value: str) -> str:
    return f"try_cast({scaled(value)} AS BIGINT)"


def fits_unsigned(value: str, bits: int) -> str:
    return f"coalesce({value} >= 0 AND {value} < pow(2, {bits}), true)"


def fit(*columns: str) -> str:
    return " AND ".join(
        fits_unsigned(scaled(name), 63 if name == "amount" else 32) for name in columns
    )


def parse_iso_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({text} AS DATE) END"


def select_list(build_expr: Callable[[str], str], columns: Iterable[str]) -> str:
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def live(day: str) -> str:
    """Build a predicate on `FUND_RECORDS` for funds that are listed and not past maturity on `day`."""
    return f"listdate BETWEEN DATE '1901-01-01' AND {day} AND (maturity_text IS NULL OR maturitydate >= {day})"


def in_sector(sector: str) -> str:
    return f"code IN (SELECT code FROM sector_members WHERE sector_id = '{sector}' AND dt = {DAY})"


def latest(relation: str, partition_by: str, order_by: str = "row_id DESC") -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1)"


def correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def ranked_returns(aligned: str, pair_key: str) -> str:
    """Build a subquery for the returns of `x` and `y` per pair and `dt`, with their average ranks."""
    rank_exprs = (
        f"rank() OVER (PARTITION BY {pair_key} ORDER BY {side}_return)"
        f" + (count(*) OVER (PARTITION BY {pair_key}, {side}_return) - 1) / 2 AS {side}_rank"
        for side in "xy"
    )
    return f"""(
        SELECT *, {", ".join(rank_exprs)}
        FROM (SELECT {pair_key}, dt, (x - x0) / x0 AS x_return, (y - y0) / y0 AS y_return
              FROM (SELECT *, lag(x) OVER w AS x0, lag(y) OVER w AS y0
                    FROM {aligned} WINDOW w AS (PARTITION BY {pair_key} ORDER BY dt))
              WHERE x0 <> 0 AND y0 <> 0))"""


def coefficients(returns: str, pair_key: str) -> str:
    return f"""(
        SELECT {pair_key}, count(*) AS observations, {correlation("x_return", "y_return")} AS pearson,
               {correlation("x_rank", "y_rank")} AS spearman
        FROM {returns} GROUP BY {pair_key})"""


def series_entries(*fields: str) -> str:
    """Explode successful series responses to one row per date. Each array in `fields` must match `times` in length."""
    return f"""(
        SELECT response_id, code, request_kind, generate_subscripts(times, 1) AS position, unnest(times) AS dt,
               {select_list("unnest({})".format, fields)}
        FROM series_responses
        WHERE error_code = 0 AND {" AND ".join(f"len({name}) = len(times)" for name in fields)})"""


def select_current_closes(quotes: str) -> str:
    keyed_quotes = (
        f"(SELECT * FROM {quotes} WHERE index_code IS NOT NULL AND dt IS NOT NULL)"
    )
    return f"(SELECT index_code, dt, close FROM {latest(keyed_quotes, 'index_code, dt')} WHERE isfinite(close))"


FEES = f"round(({known('mer')} + {known('cer')}) * 100) / 100"
LATEST_RESPONSE_ORDER = "response_id DESC, position DESC"

VENDOR_ROWS = f"(SELECT * REPLACE ({NUMBER} AS code) FROM vendor_bars WHERE {NUMBER} IS NOT NULL AND dt IS NOT NULL)"
PRIMARY_ROWS = "(SELECT * FROM primary_bars WHERE code IS NOT NULL AND dt IS NOT NULL)"
QUOTE_ROWS = (
    "(SELECT * FROM index_quotes WHERE index_code IS NOT NULL AND dt IS NOT NULL)"
)
VENDOR_BARS = latest(VENDOR_ROWS, "code, dt")
PRIMARY_BARS = latest(PRIMARY_ROWS, "code, dt")
QUOTES = latest(QUOTE_ROWS, "index_code, dt")
CLOSES = select_current_closes("index_quotes")

FUND_RECORDS = f"""(
    SELECT code, name, upper(tracking) AS tracking, type, mer, cer, listdate::DATE AS listdate,
           fund_feed.maturitydate AS maturity_text, {parse_iso_date("fund_feed.maturitydate")} AS maturitydate
    FROM fund_feed)"""
DEDUPLICATED_FUND_RECORDS = latest(
    f"(SELECT code AS text_code, * REPLACE ({NUMBER} AS code) FROM {FUND_RECORDS} WHERE {NUMBER} IS NOT NULL)",
    "code",
    "text_code",
)

SNAPSHOT_LENGTHS_MATCH = (
    "coalesce("
    + " AND ".join(f"len({name}) = len(codes)" for name in SNAPSHOT_NUMBERS)
    + ", false)"
)
SNAPSHOT_QUOTES = f"""(
    SELECT response_id, position::INT AS position, dt, code, {select_list(known, SNAPSHOT_NUMBERS)}
    FROM (SELECT response_id, generate_subscripts(codes, 1) AS position, dt, unnest(codes) AS code,
                 {select_list("unnest({})".format, SNAPSHOT_NUMBERS)}
          FROM snapshot_responses WHERE error_code = 0 AND {SNAPSHOT_LENGTHS_MATCH}))"""
ACTIVE_BY_DAY = f"""(
    SELECT DISTINCT dt, code FROM sector_members JOIN {FUND_RECORDS} USING (code)
    WHERE sector_id = 'etf_all' AND {NOT_MONEY_MARKET} AND {live("dt")})"""
NOT_BLOCKED = "dt NOT IN (SELECT dt FROM snapshot_responses WHERE error_code <> 0)"


def select_bars(quotes: str) -> str:
    normalised_quotes = f"""(
        SELECT * REPLACE ({NUMBER} AS code, trunc(coalesce(volume, 0)) AS volume,
                          if(trunc(coalesce(volume, 0)) = 0, 0, trunc(trades_count)) AS trades_count)
        FROM {quotes} WHERE {NUMBER} IS NOT NULL)"""
    return f"""(
        SELECT code, dt, {select_list(fixed, PRICES)}, try_cast(volume AS BIGINT) AS volume,
               coalesce({fixed("amount")}, 0) AS amount, try_cast(trades_count AS BIGINT) AS trades_count,
               adjfactor, {fixed("netvalue")} AS netvalue, float_unit
        FROM {latest(normalised_quotes, "code, dt", LATEST_RESPONSE_ORDER)}
        WHERE {fit(*PRICES, "amount", "netvalue")} AND {fits_unsigned("volume", 63)} AND {fits_unsigned("trades_count", 32)})"""


SNAPSHOT_BARS = select_bars(
    f"(SELECT * FROM {SNAPSHOT_QUOTES} SEMI JOIN {ACTIVE_BY_DAY} USING (dt, code))"
)

NUMBERED_HISTORY_BARS = f"""(
    SELECT row_id, {NUMBER} AS code, dt, {select_list(fixed, PRICES)}, coalesce({known("volume")}, 0) AS volume,
           coalesce({fixed("amount")}, 0) AS amount, {known("turnover")} AS turnover, {fixed("netvalue")} AS netvalue
    FROM vendor_bars WHERE {NUMBER} IS NOT NULL AND {fit(*PRICES, "amount", "netvalue")})"""
HISTORY_BARS = f"(SELECT * EXCLUDE (row_id) FROM {NUMBERED_HISTORY_BARS})"
VENDOR_SUPPLEMENT = f"""(
    SELECT row_id, landed_at, {NUMBER} AS code, dt, {select_list(fixed, ("close", "netvalue"))},
           {known("turnover")} AS turnover
    FROM vendor_bars WHERE {NUMBER} IS NOT NULL AND {fit("close", "netvalue")})"""

CLEANED_TURNOVER = "nullif(trim(replace(turnover, ',', ''), ' '), '')"
TURNOVER_NUMBER = f"""
    CASE WHEN regexp_full_match({CLEANED_TURNOVER}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast({CLEANED_TURNOVER} AS DOUBLE) END"""
DAY_SUPPLEMENT = f"""(
    SELECT row_id, {NUMBER} AS code, (SELECT max(dt) FROM primary_bars) AS dt, {select_list(fixed, ("close", "netvalue"))},
           {TURNOVER_NUMBER} AS turnover
    FROM day_export
    WHERE NOT isnan(close) AND {NUMBER} IS NOT NULL AND {fit("close", "netvalue")}
      AND ({CLEANED_TURNOVER} IS NULL OR {TURNOVER_NUMBER} IS NOT NULL))"""

FUND_VALUES = f"""(
    SELECT code, dt, close * adjfactor AS value FROM {PRIMARY_BARS} WHERE close > 0 AND {positive("adjfactor")})"""
TRACKING_FUND_VALUES = f"(SELECT code, tracking, dt, value FROM {FUND_VALUES} JOIN {DEDUPLICATED_FUND_RECORDS} USING (code))"
FUNDS_JOINED_TO_INDICES = f"""(
    SELECT code, tracking, f.dt, i.close AS x, f.value AS y
    FROM {TRACKING_FUND_VALUES} f JOIN {CLOSES} i ON i.index_code = f.tracking AND i.dt = f.dt WHERE i.close > 0)"""
FUND_RETURNS = ranked_returns(FUNDS_JOINED_TO_INDICES, "code, tracking")

PAIR = '"first", "second"'


def pair_returns_sql(closes: str) -> str:
    aligned = f"""(
        SELECT a.index_code AS "first", b.index_code AS "second", a.dt, a.close AS x, b.close AS y
        FROM {closes} a JOIN {closes} b ON a.dt = b.dt AND a.index_code < b.index_code)"""
    return ranked_returns(aligned, PAIR)


def correlated_pairs_sql(closes: str) -> str:
    return f"(SELECT * FROM {coefficients(pair_returns_sql(closes), PAIR)} WHERE pearson > 0.91 AND spearman > 0.91)"


def bidirectional_edges(edges: str) -> str:
    return f"""(SELECT unnest(["first", "second"]) AS a, unnest(["second", "first"]) AS b, * FROM {edges})"""


def connected_components_sql(edges: str) -> str:
    return f"""(
        WITH RECURSIVE steps AS MATERIALIZED {bidirectional_edges(edges)},
        reach(a, b) AS (SELECT a, a FROM steps UNION SELECT reach.a, steps.b FROM reach JOIN steps ON steps.a = reach.b)
        SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
        FROM (SELECT a AS index_code, min(b) AS group_id FROM reach GROUP BY a))"""


PAIR_RETURNS = pair_returns_sql(CLOSES)
CORRELATIONS = coefficients(PAIR_RETURNS, PAIR)
CORRELATED_PAIRS = correlated_pairs_sql(CLOSES)
CORRELATION_GROUPS = connected_components_sql(CORRELATED_PAIRS)
