"""Column expressions for fund category, fees and listing status."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmill.functions.columns import ColumnOrName, as_column, first_matching_label
from fundmill.functions.numbers import nan_to_null

# Maps the vendor's investment-type labels to categories.
CATEGORIES = {
    "商品型基金": "commodity",
    "国际(QDII)股票型基金": "qdii",
    "增强指数型基金": "enhanced_index",
    "被动指数型基金": "index",
    "被动指数型债券基金": "bond",
}
MONEY_MARKET_LABEL = "货币市场型基金"

# The vendor uses a placeholder listing date in 1899 or 1900 for funds that were never listed.
MIN_VALID_DATE = date(1901, 1, 1)


def category(label: ColumnOrName) -> Column:
    """Map an investment-type label to its category, or null if there is no exact match."""
    label = as_column(label)
    return first_matching_label(
        {name: label == vendor_label for vendor_label, name in CATEGORIES.items()}
    )


def is_not_money_market(label: ColumnOrName) -> Column:
    """Check that the fund type is not money market. A null type yields null, so filters drop it."""
    return as_column(label) != MONEY_MARKET_LABEL


def total_fees(management: ColumnOrName, custody: ColumnOrName) -> Column:
    """Return the total annual fee in percent, rounded to two decimals, or null if either fee is missing."""
    return F.round((nan_to_null(management) + nan_to_null(custody)) * 100) / 100


def has_real_listing(listed: ColumnOrName) -> Column:
    return F.to_date(listed) >= MIN_VALID_DATE


def is_listed_by(listed: ColumnOrName, day: date | Column) -> Column:
    """Check whether the fund was listed on or before `day`, ignoring the time of day."""
    return F.to_date(listed) <= day


def is_not_matured(maturity: ColumnOrName, day: date | Column) -> Column:
    """Check whether the fund has no maturity date or matures on or after `day`."""
    return F.isnull(maturity) | (as_column(maturity) >= day)
