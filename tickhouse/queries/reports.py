"""Queries over the rows of the daily report workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tickhouse.operators import sheets
from tickhouse.plans import report_refresh
from tickhouse.queries.shared_sql import IS_PRODUCT
from tickhouse.sources.tables import read_table
from tickhouse.sources.warehouse import Warehouse


def report_sheets_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets into one bronze table with named string columns, dropping empty rows."""
    report_rows = read_table(spark, data_dir, "report_rows")
    return report_refresh.refresh_raw_sheets(Warehouse.in_scratch(spark), report_rows)


REPORT_SHEETS_TO_BRONZE_SQL = """
SELECT workbook, sheet_name AS category, row_no, report_date,
       c[1] AS sub_category, c[2] AS product_group, c[3] AS product_code, c[4] AS product_name,
       c[5] AS traded_contracts, c[6] AS volume_eur, c[7] AS pc_ratio,
       c[8] AS open_interest_prev_day
FROM (SELECT *, [nullif(trim(cell, ' '), '') FOR cell IN cells[1:8]] AS c FROM report_rows)
WHERE list_count(c) > 0
"""

_NUMERIC_CASTS = {
    name: rf"try_cast(regexp_extract(replace({name}, ',', ''), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"
    for name in ["traded_contracts", "volume_eur", "pc_ratio", "open_interest_prev_day"]
}
_INVALID_CELL_COUNT = " + ".join(
    f"if({name} <> '--' AND {cast_expr} IS NULL, 1, 0)"
    for name, cast_expr in _NUMERIC_CASTS.items()
)
_TYPED_ROWS = f"""(
    SELECT * REPLACE ({", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _NUMERIC_CASTS.items())}),
           {_INVALID_CELL_COUNT} AS unreadable_cells
    FROM ({REPORT_SHEETS_TO_BRONZE_SQL}))"""


def report_numbers_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sheet measures to numbers and count the unparseable cells in each row."""
    bronze = sheets.report_rows_to_bronze(read_table(spark, data_dir, "report_rows"))
    return sheets.cast_measures(bronze).select(
        "workbook",
        "category",
        "row_no",
        "product_code",
        *sheets.SHEET_MEASURES,
        "unreadable_cells",
    )


REPORT_NUMBERS_TYPED_SQL = f"""
SELECT * EXCLUDE (report_date, sub_category, product_group, product_name) FROM {_TYPED_ROWS}
"""


def report_sheets_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the workbook pipeline's three tables and return the category summary."""
    report_rows = read_table(spark, data_dir, "report_rows")
    return report_refresh.refresh_reports(Warehouse.in_scratch(spark), report_rows)


REPORT_SHEETS_REFRESH_JOB_SQL = f"""
SELECT report_date, category, sub_category,
       sum(traded_contracts) AS total_contracts, sum(volume_eur) AS total_volume_eur,
       sum(open_interest_prev_day) AS total_open_interest,
       count(DISTINCT product_code) AS product_count, avg(pc_ratio) AS avg_pc_ratio
FROM {_TYPED_ROWS} WHERE {IS_PRODUCT} AND traded_contracts >= 0 GROUP BY ALL
"""
