"""Parse report sheet rows from cell arrays into named, typed columns."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.cleaning import cast_numeric_columns

# Sheet columns, from left to right.
SHEET_LABELS = ("sub_category", "product_group", "product_code", "product_name")
SHEET_MEASURES = (
    "traded_contracts",
    "volume_eur",
    "pc_ratio",
    "open_interest_prev_day",
)
# The value that sheets use for a measure that does not apply.
NULL_PLACEHOLDER = "--"


def report_rows_to_bronze(sheet_rows: DataFrame) -> DataFrame:
    """Extract the cells of all sheets into named, trimmed columns and drop empty rows.

    Cell values remain strings. The sheet name becomes the product category.
    """
    column_names = (*SHEET_LABELS, *SHEET_MEASURES)
    cells = [
        F.nullif(F.trim(F.get("cells", index)), F.lit("")).alias(name)
        for index, name in enumerate(column_names)
    ]
    category = F.col("sheet_name").alias("category")
    parsed = sheet_rows.select("workbook", category, "row_no", "report_date", *cells)
    return parsed.filter(F.coalesce(*column_names).isNotNull())


def cast_measures(bronze: DataFrame) -> DataFrame:
    """Cast the measures to numeric types, counting unparseable values in ``unreadable_cells``."""
    typed = cast_numeric_columns(
        bronze.withColumn("_text", F.struct(*SHEET_MEASURES)), SHEET_MEASURES
    )
    cast_failures = [
        F.when(
            F.col(name).isNull() & (F.col("_text")[name] != NULL_PLACEHOLDER), 1
        ).otherwise(0)
        for name in SHEET_MEASURES
    ]
    return typed.withColumn(
        "unreadable_cells", reduce(operator.add, cast_failures)
    ).drop("_text")
