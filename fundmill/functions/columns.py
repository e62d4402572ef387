"""Helpers for building expressions from columns or their names."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def map_columns(
    function: Callable[[str], Column], names: Iterable[str]
) -> dict[str, Column]:
    """Apply `function` to each column and return a mapping for `withColumns`."""
    return {name: function(name) for name in names}


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions, in order."""
    labels = (
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    )
    # Unlike `array_compact` and `filter`, `array_remove` supports whole-stage code generation.
    return F.array_remove(F.array(*labels), "")


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant `array<bigint>` from one JSON string, avoiding the per-element JVM calls of `F.lit`."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")
