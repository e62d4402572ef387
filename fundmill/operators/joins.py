"""Salted inner join for keys that may be heavily skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target rows per salt on each side, unless that would create far more salt combinations than tasks.
ROWS_PER_SALT = 2_000
MAX_SALTS_PER_TASK = 8

# Approximate number of sampled rows for each salt that a key needs.
SAMPLES_PER_SALT = 20

# Hot keys are broadcast, so their number is capped. Keys beyond the cap are joined unsalted.
MAX_HOT_KEYS = 10_000


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_sample_fraction(rows_per_salt: int = ROWS_PER_SALT) -> float:
    """Return the sampling fraction needed to estimate the hot keys of a join input."""
    return min(SAMPLES_PER_SALT / rows_per_salt, 1.0)


def sample_join_keys(
    df: DataFrame, join_keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    return df.select(*join_keys).sample(get_sample_fraction(rows_per_salt), seed=0)


def find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Find keys that need multiple `left_salts` or `right_salts`, given inputs sampled at `get_sample_fraction`."""
    fraction = get_sample_fraction(rows_per_salt)
    left_keys, right_keys = (
        df.select(*join_keys).withColumn("side", F.lit(side))
        for side, df in (("left", left), ("right", right))
    )
    required_salts = {
        side: f"ceil(count_if(side = '{side}') / {fraction * rows_per_salt}D)"
        for side in ("left", "right")
    }
    max_salts = MAX_SALTS_PER_TASK * _get_shuffle_partitions(left)
    salt_exprs = (
        F.expr(f"least(greatest({count}, 1), {max_salts}) AS {side}_salts")
        for side, count in required_salts.items()
    )
    salt_combinations = F.col("left_salts") * F.col("right_salts")
    salt_counts = (
        left_keys.union(right_keys).dropna().groupBy(*join_keys).agg(*salt_exprs)
    )
    return (
        salt_counts.where(salt_combinations > 1)
        .orderBy(salt_combinations.desc())
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    samples: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the same rows as `left.join(right, join_keys)`, salting hot keys to spread them across tasks.

    Adaptive query execution (AQE) measures skew in input bytes, so it misses keys with small inputs but high fan-out.
    Both sides should be scans, so that row IDs, and therefore salts, are deterministic across task retries.

    Each side is scanned an extra time by `sample_join_keys` unless the caller provides both `samples`. The samples
    affect only how work is distributed, never the result.
    """
    samples = samples or [
        sample_join_keys(df, join_keys, rows_per_salt) for df in (left, right)
    ]
    hot_keys = find_hot_keys(*samples, join_keys, rows_per_salt).toArrow()
    if not hot_keys.num_rows:
        return left.join(right, list(join_keys))

    salt_counts = F.broadcast(left.sparkSession.createDataFrame(hot_keys))
    salted_keys = [*join_keys, "left_salt", "right_salt"]

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.withColumn("_number", F.monotonically_increasing_id())
            .join(salt_counts, list(join_keys), "left")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64(_number), coalesce({side}_salts, 1)) AS {side}_salt",
                f"explode(sequence(0, coalesce({other_side}_salts, 1) - 1)) AS {other_side}_salt",
            )
            # An explicit partition count stops AQE from coalescing these partitions, which are small in bytes.
            .repartition(_get_shuffle_partitions(df), *salted_keys)
        )

    return (
        add_salts(left, "left", "right")
        .join(add_salts(right, "right", "left"), salted_keys)
        .drop("left_salt", "right_salt")
    )
