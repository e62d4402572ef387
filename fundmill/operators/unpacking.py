"""Explode columnar responses, which hold one array per field, into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lists_have_equal_length(array_cols: Sequence[str]) -> Column:
    """Return whether all the arrays are non-null and of equal length. The result is never null."""
    first, *others = array_cols
    same_lengths = " AND ".join(
        f"array_size({name}) = array_size({first})" for name in others
    )
    return F.expr(f"({same_lengths}) IS TRUE")


def explode_lists(
    responses: DataFrame, keep_cols: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Zip and explode `array_cols` into one row per 1-based `position`, retaining their names and `keep_cols`.

    Shorter arrays are padded with nulls, so check `lists_have_equal_length` first.
    """
    exploded = responses.select(
        *keep_cols, F.posexplode(F.arrays_zip(*array_cols)).alias("offset", "entry")
    )
    return exploded.selectExpr(*keep_cols, "offset + 1 AS position", "entry.*")
