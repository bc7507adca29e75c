"""Refresh of exchange statistics from workbooks: combine the sheets, cast types and aggregate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickhouse.operators import market, sheets
from tickhouse.operators.cleaning import BAD_CODES, product_rows
from tickhouse.operators.quality import DROP, WARN, Rule, apply_rules
from tickhouse.plans.checked_tables import overwrite_validated
from tickhouse.sources.warehouse import Warehouse

SHEET_RULES = (
    Rule("valid_traded_contracts", "traded_contracts >= 0", DROP),
    Rule("valid_volume_eur", "volume_eur >= 0", WARN),
)


def refresh_reports(
    warehouse: Warehouse, sheet_rows: DataFrame, bad_codes: Sequence[str] = BAD_CODES
) -> DataFrame:
    """Overwrite the bronze, silver and gold tables in that order and return the gold summary."""
    typed = sheets.cast_measures(
        product_rows(refresh_raw_sheets(warehouse, sheet_rows), bad_codes)
    )
    validated = overwrite_validated(
        warehouse,
        apply_rules(typed, SHEET_RULES),
        "silver_report_rows",
        "The product rows of all sheets, with measures as numbers.",
    )
    return warehouse.materialize_view(
        market.category_summary(validated),
        "gold_report_summary",
        "What each category and sub-category traded per day, according to the workbooks.",
    )


def refresh_raw_sheets(warehouse: Warehouse, sheet_rows: DataFrame) -> DataFrame:
    """Overwrite the bronze table with the non-empty rows of all sheets."""
    return warehouse.materialize_view(
        sheets.report_rows_to_bronze(sheet_rows),
        "bronze_report_rows",
        "The non-empty rows of all report sheets, as text.",
    )
