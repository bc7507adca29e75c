"""Row-level cleaning of exchange statistics. None of these transformations causes a shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.columns import all_of
from tickhouse.functions.numbers import parse_report_number

# Placeholder product codes found in report header rows.
BAD_CODES = ("Product Settle Type", "--")
# The sub-category that marks the subtotal of a product group.
SUBTOTAL_LABEL = "Sum"
# Measures that indicate trading activity or open interest.
ACTIVITY_MEASURES = (
    "traded_contracts",
    "traded_contracts_month",
    "traded_contracts_year",
    "volume_eur",
    "volume_eur_month",
    "volume_eur_year",
    "open_interest_prev_day",
    "open_interest_eur_prev_day",
)


def project_columns(
    df: DataFrame, columns: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Select ``columns`` in the order given. A mapping also renames each key to its value."""
    selected = df.select(*columns)
    return (
        selected.toDF(*columns.values()) if isinstance(columns, Mapping) else selected
    )


def nan_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN, which reports use for "not reported", with null so that aggregates skip it."""
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in columns})


def filter_active_rows(
    df: DataFrame, columns: Iterable[str] = ACTIVITY_MEASURES
) -> DataFrame:
    """Drop rows that are NaN in all ``columns``. Null is not NaN, so run this on raw values."""
    return df.filter(~all_of(map(F.isnan, columns)))


def has_product_code(bad_codes: Iterable[str] = BAD_CODES) -> Column:
    """Return whether the product code is non-null and not in ``bad_codes``."""
    code = F.col("product_code")
    return code.isNotNull() & ~code.isin(list(bad_codes))


def is_subtotal() -> Column:
    """Return whether a row is a subtotal, or null if its sub-category is null."""
    return F.col("sub_category") == SUBTOTAL_LABEL


def exclude_bad_codes(df: DataFrame, bad_codes: Iterable[str] = BAD_CODES) -> DataFrame:
    """Drop header rows and rows without a product code."""
    return df.filter(has_product_code(bad_codes))


def exclude_summary_rows(df: DataFrame) -> DataFrame:
    """Drop subtotals to avoid double counting. Rows with a null sub-category are also dropped."""
    return df.filter(~is_subtotal())


def product_rows(df: DataFrame, bad_codes: Iterable[str] = BAD_CODES) -> DataFrame:
    """Keep only product-level rows."""
    return exclude_summary_rows(exclude_bad_codes(df, bad_codes))


def cast_numeric_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse formatted numbers as doubles. Malformed values become null instead of raising."""
    return df.withColumns({name: parse_report_number(name) for name in columns})
