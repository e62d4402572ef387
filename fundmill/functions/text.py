"""Strict string parsers for fund codes, dates and numbers. Unparseable input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmill.functions.columns import ColumnOrName, as_column

FUND_CODE_PATTERN = r"^[0-9]{6}"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def fund_number(code: ColumnOrName) -> Column:
    """Parse the six leading ASCII digits of a code such as `510050.SH`, which identify the fund across markets."""
    code = as_column(code)
    return F.when(
        code.rlike(FUND_CODE_PATTERN), F.substring(code, 1, 6).try_cast("bigint")
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Unlike a cast, this rejects `NaN`, `Infinity`, `1d` and padding."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def strip_thousands_separators(text: ColumnOrName) -> Column:
    """Remove thousands separators and trim spaces, returning null if the result is empty."""
    return F.nullif(F.trim(F.translate(text, ",", "")), F.lit(""))


def is_unparseable(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether non-null text failed to parse."""
    return F.isnotnull(text) & F.isnull(parsed)


def parse_delivery_number(file_name: ColumnOrName) -> Column:
    """Parse the delivery number from a landed file's name, such as `17.csv`."""
    return F.substring_index(file_name, ".", 1).try_cast("bigint")
