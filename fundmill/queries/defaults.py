"""Default dates and sector for the named queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AS_OF = date(2025, 2, 21)
HISTORY_START = date(2024, 1, 2)
QUARTER = (date(2024, 10, 1), date(2024, 12, 31))
THEME = "theme_00"

# Queries that update a store use the rows landed before this cutoff as the initial load.
FIRST_LOAD_END = datetime(2025, 1, 1, tzinfo=UTC)


def split_by_landing_time(
    df: DataFrame, cutoff: datetime = FIRST_LOAD_END
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those landed before `cutoff` and those landed at or after it."""
    is_before_cutoff = F.col("landed_at") < cutoff
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
