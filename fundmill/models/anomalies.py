"""Compute per-fund anomaly scores for bars that pass the data quality rules.

Each fund's baseline uses the median and interquartile range, so outliers cannot mask themselves by inflating the
spread. All measures are on a log scale, so deviations of 10x and 0.1x score equally.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.columns import any_of
from fundmill.functions.numbers import SCALE, finite_or_null
from fundmill.plans.bars import current_primary_bars, current_vendor_bars
from fundmill.plans.performance import effective_adjustment_factor
from fundmill.plans.quality import BAR_RULES
from fundmill.schemas import BAR_KEY

ANOMALY_THRESHOLD = 10.0

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# The profiled measures, each with a lower bound on its spread for funds with almost no variation.
MIN_SPREADS = {
    "move": 0.003,
    "size": 0.25,
    "trade_price": 0.002,
    "close_gap": 0.0001,
    "volume_gap": 0.02,
}

# Each signal is a deviation scaled by the fund's own spread.
SIGNALS = {
    "price_spike": "spike / move_spread",
    "unusual_volume": "(size - size_centre) / size_spread",
    "amount_off_price": "greatest(abs(trade_price - trade_price_centre) - day_range, 0) / trade_price_spread",
    "vendor_close_differs": "(close_gap - close_gap_centre) / close_gap_spread",
    "vendor_volume_differs": "(volume_gap - volume_gap_centre) / volume_gap_spread",
}


def compute_bar_measures(primary_bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Compute the scoring measures for current primary bars that pass all data quality rules.

    `spike` compares the adjusted close with its centred five-bar rolling median. A sustained move also shifts the
    median, so only transient moves stand out. `trade_price` compares the average traded price with the close, a
    difference that `day_range` may explain. `close_gap` and `volume_gap` are log differences from the vendor's values.
    """
    violates_rule = F.coalesce(
        any_of(F.expr(rule) for rule in BAR_RULES.values()), F.lit(False)
    )
    vendor = current_vendor_bars(vendor_bars).selectExpr(
        *BAR_KEY, "close AS vendor_close", "volume AS vendor_volume"
    )
    date_window = Window.partitionBy("code").orderBy("dt")
    return (
        current_primary_bars(primary_bars)
        .where(~violates_rule)
        .join(vendor, list(BAR_KEY), "left")
        .withColumn("level", F.ln("close") + F.ln(effective_adjustment_factor()))
        .withColumn(
            "nearby",
            F.sort_array(F.collect_list("level").over(date_window.rowsBetween(-2, 2))),
        )
        .select(
            *BAR_KEY,
            "close",
            "volume",
            (F.col("level") - F.lag("level").over(date_window)).alias("move"),
            F.expr("level - nearby[size(nearby) DIV 2] AS spike"),
            F.expr("ln(volume) AS size"),
            F.expr("ln(amount) - ln(volume) - ln(close) AS trade_price"),
            F.expr("coalesce(ln(high) - ln(low), 0) AS day_range"),
            finite_or_null(F.expr(f"ln(close) - ln(vendor_close * {SCALE})")).alias(
                "close_gap"
            ),
            finite_or_null(F.expr("log1p(volume) - log1p(vendor_volume)")).alias(
                "volume_gap"
            ),
        )
    )


def fit_profiles(measures: DataFrame) -> DataFrame:
    """Compute the median and IQR-based spread of each profiled measure per fund."""
    quartiles = measures.groupBy("code").agg(
        *(
            F.expr(f"percentile_approx({name}, array(0.25, 0.5, 0.75)) AS {name}")
            for name in MIN_SPREADS
        )
    )
    return quartiles.selectExpr(
        "code",
        *(f"{name}[1] AS {name}_centre" for name in MIN_SPREADS),
        *(
            f"greatest(({name}[2] - {name}[0]) / {NORMAL_IQR}, {min_spread}) AS {name}_spread"
            for name, min_spread in MIN_SPREADS.items()
        ),
    )


def score(measures: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each bar's largest absolute deviation as `score`, with the corresponding `signal` and a `suspect` flag."""

    def score_signal(signal: str) -> Column:
        return F.expr(
            f"struct(coalesce(abs({SIGNALS[signal]}), 0D) AS score, '{signal}' AS signal)"
        )

    strongest_signal = F.greatest(*map(score_signal, SIGNALS))
    return (
        measures.join(profiles, "code", "left")
        .withColumn("strongest", strongest_signal)
        .selectExpr(
            *BAR_KEY,
            "close",
            "volume",
            "strongest.*",
            f"strongest.score > {ANOMALY_THRESHOLD} AS suspect",
        )
    )
