"""Parse numeric strings and round monetary amounts.

A plain cast is too permissive (it accepts ``NaN``, ``1e3`` and ``5d``), so each parser validates
the format first and returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickhouse.functions.columns import ColumnOrName, as_column

PRICE_PATTERN = r"\A *-?[0-9]{1,15}(\.[0-9]+)? *\z"
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.cast(data_type))


def parse_integer(text: ColumnOrName, max_digits: int = 18) -> Column:
    """Parse an integer of up to ``max_digits`` digits; 18 digits always fit in a bigint."""
    return _cast_if_matches(text, rf"\A-?[0-9]{{1,{max_digits}}}\z", "bigint")


def parse_double(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return _cast_if_matches(text, PLAIN_NUMBER_PATTERN, "double")


def parse_report_number(text: ColumnOrName) -> Column:
    """Parse a report number that uses commas as thousands separators."""
    return parse_double(F.replace(text, F.lit(",")))


def parse_price(text: ColumnOrName, data_type: str = "decimal(18,2)") -> Column:
    """Parse a price string, by default rounding to two decimal places, ties away from zero."""
    return _cast_if_matches(text, PRICE_PATTERN, data_type)


def format_price(text: ColumnOrName) -> Column:
    """Format a price string with exactly two decimal places and no padding."""
    return parse_price(text).cast("string")


def round_money(amount: ColumnOrName, precision: int = 28) -> Column:
    """Round to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return as_column(amount).cast(f"decimal({precision},2)")


def is_finite_positive(value: ColumnOrName) -> Column:
    """Check whether a double is positive and finite. Excludes NaN, which Spark sorts highest."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))
