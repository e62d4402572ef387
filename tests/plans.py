"""Look at physical plans."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def physical_plan(frame: DataFrame) -> str:
    """The plan as it stands: after an action on `frame`, that is the final adaptive plan."""
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable(frame: DataFrame) -> None:
    """No product of two tables, no row-at-a-time Python and no window over a whole table."""
    plan = physical_plan(frame)
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan], plan
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    ), plan


def patch_writes_with_plan_checks(patch: pytest.MonkeyPatch) -> None:
    """Apply `assert_scalable` to all that is written or checkpointed, of which a query's result shows only the scan."""

    def checked(store: Callable) -> Callable:
        def check_and_store(source: DataFrame | DataFrameWriter, *args, **kwargs):
            assert_scalable(source if isinstance(source, DataFrame) else source._df)
            return store(source, *args, **kwargs)

        return check_and_store

    for owner, name in [
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "csv"),
        (ClassicDataFrame, "checkpoint"),
    ]:
        patch.setattr(owner, name, checked(getattr(owner, name)))
