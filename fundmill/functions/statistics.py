"""Returns, ranks and correlation as window and aggregate expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from fundmill.functions.columns import ColumnOrName, as_column
from fundmill.functions.numbers import nan_to_null


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return `(current - previous) / previous`, or null if `previous` is 0."""
    previous = as_column(previous)
    return F.try_divide(as_column(current) - previous, previous)


def mean_rank(order_col: str, partition_cols: Sequence[str]) -> Column:
    """Window function: return the 1-based ascending rank, assigning ties their average rank."""
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    last_tied_rank = F.count("*").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (F.rank().over(window) + last_tied_rank) / 2


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate function: check whether any values differ. Floating-point variance is too imprecise for this."""
    return F.min(value) < F.max(value)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation, or null for a constant series, where `F.corr` fails."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), nan_to_null(coefficient))
