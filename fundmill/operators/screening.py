"""Split rows into accepted and rejected sets, so that invalid input is never silently dropped."""

from collections import Counter
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fundmill.functions.columns import first_matching_label
from fundmill.workspace import stage


class ValidationResult(NamedTuple):
    """The full input, split into accepted and rejected rows. Rejected rows keep their raw values and have a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def flag_invalid_rows(
    df: DataFrame, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    """Set `reason` to the first matching rejection rule, preserving any reason set by an earlier step."""
    reason = first_matching_label(rejection_rules)
    return df.withColumn(
        "reason", F.coalesce("reason", reason) if "reason" in df.columns else reason
    )


def is_flagged(df: DataFrame) -> Column:
    return F.isnotnull("reason") if "reason" in df.columns else F.lit(False)


def split_flagged(df: DataFrame) -> ValidationResult:
    return ValidationResult(
        df.where("reason IS NULL").drop("reason"), df.where("reason IS NOT NULL")
    )


def validate_rows(
    df: DataFrame,
    rejection_rules: Mapping[str, Column],
    staged: bool = False,
    tally: Observation | None = None,
) -> ValidationResult:
    """Reject rows that match a rejection rule. Set `staged` to compute an expensive `df` only once for both outputs.

    Passing `tally` implies `staged`, and records the `count` and `last_dt` of the accepted rows in the same pass.
    """
    flagged = flag_invalid_rows(df, rejection_rules)
    if tally:
        metrics = (
            "count_if(reason IS NULL) AS count",
            "max(IF(reason IS NULL, dt, NULL)) AS last_dt",
        )
        flagged = flagged.observe(tally, *map(F.expr, metrics))
    return split_flagged(stage(flagged) if staged or tally else flagged)


def union_rejected(*rejected_dfs: DataFrame) -> DataFrame:
    """Union the rows rejected at different steps, casting columns with conflicting types to string."""
    type_counts = Counter(
        name for name, _ in {column for df in rejected_dfs for column in df.dtypes}
    )
    aligned_dfs = (
        df.withColumns(
            {
                name: F.col(name).cast("string")
                for name in df.columns
                if type_counts[name] > 1
            }
        )
        for df in rejected_dfs
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )
