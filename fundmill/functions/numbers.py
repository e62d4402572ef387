"""Convert raw doubles to fixed-point integers.

Prices, net asset values and monetary amounts are stored as integers in units of 1/10,000, so two feeds can be
compared for exact equality. They are exchanged as unsigned types, so each conversion has a matching range check.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmill.functions.columns import ColumnOrName, as_column

SCALE = 10_000.0

# Exclusive upper bounds. Spark's integers are signed, so the limit for 64-bit fields is 2^63.
UINT32_LIMIT = 2.0**32
INT64_LIMIT = 2.0**63

# Adding exactly 0.5 would incorrectly round the largest double below 0.5 up to 1.
JUST_UNDER_HALF = math.nextafter(0.5, 0)


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(value, F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Check whether `value` is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def _add_rounding_offset(value: Column) -> Column:
    """Offset `value` so that truncation rounds it to the nearest integer, with ties away from zero."""
    return value + F.signum(value) * JUST_UNDER_HALF


def fixed_point(value: ColumnOrName) -> Column:
    """Scale `value` by 10,000 and round to the nearest bigint. Return null for null, NaN or overflow.

    Matches `F.round` at a fifth of the cost, because it does not allocate a `BigDecimal` per row.
    """
    return _add_rounding_offset(as_column(value) * SCALE).try_cast("bigint")


def _is_out_of_range(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return (value <= lower_bound) | (F.nanvl(value, F.lit(0.0)) >= upper_bound)


def fixed_point_overflows(value: ColumnOrName, end: float = UINT32_LIMIT) -> Column:
    """Check whether the fixed-point form of `value` is outside `[0, end)`. Never true for null or NaN."""
    return _is_out_of_range(as_column(value) * SCALE, -0.5, end - 0.5)


def whole_count(value: ColumnOrName) -> Column:
    """Truncate `value` to a bigint. Return null for null, NaN or overflow."""
    return as_column(value).try_cast("bigint")


def whole_count_overflows(value: ColumnOrName, end: float = UINT32_LIMIT) -> Column:
    """Check whether the truncated `value` is outside `[0, end)`. Never true for null or NaN."""
    return _is_out_of_range(as_column(value), -1.0, end)


def zero_if_missing(activity: ColumnOrName) -> Column:
    """Fill a null or NaN volume or traded amount with zero, since a missing value means no trades."""
    return F.coalesce(nan_to_null(activity), F.lit(0.0))


def zero_if_idle(value: ColumnOrName, volume: ColumnOrName) -> Column:
    """Return zero on zero-volume days, when feeds repeat stale values. A null volume leaves `value` unchanged."""
    return F.when(as_column(volume) == 0, 0).otherwise(as_column(value))


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate function: sum bigints as decimals to avoid overflow, returning 0 if all are null."""
    return F.coalesce(F.sum(as_column(value).cast("decimal(38,0)")), F.lit(0))
