"""Classify funds by trading behaviour to suggest a category where the label is missing or unknown."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.funds import CATEGORIES, MONEY_MARKET_LABEL, category
from fundmill.functions.numbers import finite_or_null
from fundmill.plans.bars import current_vendor_bars
from fundmill.plans.funds import deduplicate_fund_records

FUND_TYPES = [*CATEGORIES.values(), "money_market"]
MIN_DAYS = 20
HOLDOUT_MODULUS = 5

# Each feature is aggregated per fund with the median, which is robust to bad records.
DAILY_FEATURES = (
    "abs(try_divide(close, preclose) - 1)",
    "abs(try_divide(open, preclose) - 1)",
    "try_divide(high - low, close)",
    "abs(try_divide(close, netvalue) - 1)",
    "try_divide(abs(close - netvalue), high - low)",
    "close",
    "turnover",
    "amount",
)
MISSING_FEATURE_VALUE = -1.0


def build_fund_features(vendor_bars: DataFrame, fund_feed: DataFrame) -> DataFrame:
    """Return `features`, `known_type` and the dataset split (`role`) for each fund with at least `MIN_DAYS` bars."""
    medians = (
        F.percentile_approx(finite_or_null(F.expr(feature_expr)), 0.5)
        for feature_expr in DAILY_FEATURES
    )
    features = F.array(
        *(F.coalesce(median, F.lit(MISSING_FEATURE_VALUE)) for median in medians)
    )
    known_type = F.when(F.col("type") == MONEY_MARKET_LABEL, "money_market").otherwise(
        category("type")
    )
    split_expr = f"IF(known_type IS NULL, 'unlabelled', IF(code % {HOLDOUT_MODULUS} = 0, 'test', 'train'))"
    return (
        current_vendor_bars(vendor_bars)
        # A fund has one bar per date, so repartition first to avoid a partial aggregate per task and fund.
        .repartition("code")
        .groupBy("code")
        .agg(F.count("*").alias("days"), features.alias("features"))
        .where(F.col("days") >= MIN_DAYS)
        .join(
            deduplicate_fund_records(fund_feed).select(
                "code", known_type.alias("known_type")
            ),
            "code",
            "left",
        )
        .select(
            "code",
            "known_type",
            F.expr(split_expr).alias("role"),
            array_to_vector("features").alias("features"),
        )
    )


def fit(funds: DataFrame, seed: int = 0) -> RandomForestClassificationModel | None:
    """Fit a random forest on the `train` split, or return None if empty. Labels are 1-based `FUND_TYPES` positions."""
    label = F.array_position(F.lit(FUND_TYPES), F.col("known_type")).alias("label")
    train = funds.where("role = 'train'").select("features", label)
    if train.isEmpty():
        return None
    return RandomForestClassifier(numTrees=40, maxDepth=7, seed=seed).fit(train)


def predict(
    model: RandomForestClassificationModel | None, funds: DataFrame
) -> DataFrame:
    scored = (
        model.transform(funds) if model else funds.withColumn("prediction", F.lit(None))
    )
    predicted_type = F.element_at(F.lit(FUND_TYPES), F.col("prediction").cast("int"))
    return scored.select(
        "code", "known_type", "role", predicted_type.alias("predicted_type")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test split's size, `accuracy` and majority-class `baseline`."""
    return (
        predictions.where("role = 'test'")
        .groupBy("known_type")
        .agg(
            F.expr("count(*) AS funds"),
            F.expr("count_if(predicted_type = known_type) AS correct"),
        )
        .selectExpr(
            "coalesce(sum(funds), 0) AS test_funds",
            "sum(correct) / sum(funds) AS accuracy",
            "max(funds) / sum(funds) AS baseline",
        )
    )
