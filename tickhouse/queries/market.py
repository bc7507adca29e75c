"""Queries over the exchange's daily statistics."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions.dates import utc_midnight
from tickhouse.operators import cleaning, market, quality, reconciliation
from tickhouse.plans import late_files, market_refresh, market_update
from tickhouse.queries.shared_sql import (
    DATED_ACTIVE_PRODUCT_STATS,
    IS_PRODUCT,
    PRODUCTS,
    ACTIVE_PRODUCT_STATS,
    COLUMNS_NAN_AS_NULL,
)
from tickhouse.schemas import STATISTICS_SCHEMA
from tickhouse.session import new_scratch_path
from tickhouse.sources.tables import read_table
from tickhouse.sources.typed_csv import land_csv_rows
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.replay import deliveries

FIRST_SUMMARY_CUTOFF = utc_midnight(dt.date(2026, 1, 15))


def _read_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_stats")


def _read_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.dated(market.daily_trading(_read_statistics(spark, data_dir)))


def stats_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the statistics as CSV files in two batches and append each to the bronze table."""
    warehouse = Warehouse.in_scratch(spark)
    landing = new_scratch_path(spark, "landing")
    for batch in deliveries(_read_statistics(spark, data_dir), "landed_at"):
        land_csv_rows(batch.drop("landed_at"), landing)
        raw = market_refresh.ingest_statistics(warehouse, landing)
    return raw.select(*STATISTICS_SCHEMA.names, "source_file")


STATS_BRONZE_STREAM_SQL = "SELECT * EXCLUDE (landed_at) FROM daily_stats"


def silver_daily_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the validated daily trading table, excluding header, subtotal and inactive rows."""
    return market_refresh.refresh_daily_trading(
        Warehouse.in_scratch(spark), _read_statistics(spark, data_dir)
    )


SILVER_DAILY_TRADING_SQL = (
    f"SELECT * EXCLUDE (source_file, landed_at) FROM {ACTIVE_PRODUCT_STATS}"
)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table of distinct product descriptions."""
    return market_refresh.refresh_products(
        Warehouse.in_scratch(spark), _read_statistics(spark, data_dir)
    )


SILVER_PRODUCTS_SQL = f"SELECT * FROM {PRODUCTS}"


def gold_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily totals per category and sub-category."""
    return market_refresh.refresh_category_summary(
        Warehouse.in_scratch(spark), _read_trading(spark, data_dir)
    )


GOLD_CATEGORY_SUMMARY_SQL = f"""
SELECT report_date, category, sub_category,
       sum(traded_contracts) AS total_contracts,
       sum(traded_contracts_flexible) AS total_contracts_flexible,
       sum(volume_eur) AS total_volume_eur,
       sum(open_interest_prev_day) AS total_open_interest,
       sum(open_interest_eur_prev_day) AS total_open_interest_eur,
       count(DISTINCT product_code) AS product_count,
       avg(pc_ratio) AS avg_pc_ratio
FROM {DATED_ACTIVE_PRODUCT_STATS} GROUP BY ALL
"""


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each product's daily volume and its reported month- and year-to-date totals."""
    return market_refresh.refresh_product_performance(
        Warehouse.in_scratch(spark), _read_trading(spark, data_dir)
    )


GOLD_PRODUCT_PERFORMANCE_SQL = f"""
SELECT report_date, product_code, product_name, category, sub_category, product_group,
       sum(traded_contracts) AS daily_contracts, sum(volume_eur) AS daily_volume_eur,
       max(traded_contracts_month) AS mtd_contracts, max(traded_contracts_year) AS ytd_contracts,
       max(volume_eur_month) AS mtd_volume_eur, max(volume_eur_year) AS ytd_volume_eur,
       max(open_interest_prev_day) AS open_interest,
       max(open_interest_eur_prev_day) AS open_interest_eur, max(pc_ratio) AS pc_ratio
FROM {DATED_ACTIVE_PRODUCT_STATS} GROUP BY ALL
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's top 20 products by EUR volume directly from the raw statistics."""
    return market.top_movers(market.product_performance(_read_trading(spark, data_dir)))


TOP_MOVERS_SQL = f"""
SELECT report_date,
       (row_number() OVER largest_first)::INTEGER AS volume_rank,
       product_code, product_name, category, daily_contracts, daily_volume_eur, open_interest_eur
FROM ({GOLD_PRODUCT_PERFORMANCE_SQL})
WINDOW largest_first AS (
    PARTITION BY report_date
    ORDER BY daily_volume_eur DESC,
             product_code, product_name, category, sub_category, product_group)
QUALIFY volume_rank <= 20
"""


def market_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the statistics as CSV files, run a full refresh and return the published ranking."""
    landing = new_scratch_path(spark, "landing")
    land_csv_rows(_read_statistics(spark, data_dir).drop("landed_at"), landing)
    return market_refresh.refresh_market(
        spark, landing, new_scratch_path(spark, "warehouse")
    )


MARKET_REFRESH_JOB_SQL = f"{TOP_MOVERS_SQL} ORDER BY volume_rank, report_date"


def market_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the statistics in two batches and refresh incrementally, dropping rows with null dates."""
    warehouse = Warehouse.in_scratch(spark)
    landing = new_scratch_path(spark, "landing")
    rules = quality.downgrade_fail_to_drop(market.TRADING_RULES)
    for batch in deliveries(_read_statistics(spark, data_dir), "landed_at"):
        land_csv_rows(batch.drop("landed_at"), landing)
        ranking = market_update.update_market(warehouse, landing, rules=rules)
    return ranking


MARKET_INCREMENTAL_REFRESH_SQL = MARKET_REFRESH_JOB_SQL


def market_late_file_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the files landed by mid-January, then upsert the groups affected by later files."""
    warehouse = Warehouse.in_scratch(spark)
    raw = _read_statistics(spark, data_dir)
    late_files.refresh_daily_summary(
        warehouse, raw.filter(F.col("landed_at") < FIRST_SUMMARY_CUTOFF), run_no=1
    )
    return late_files.refresh_daily_summary(warehouse, raw, run_no=2)


MARKET_LATE_FILE_REFRESH_SQL = f"""
SELECT report_date, category, sub_category,
       sum(traded_contracts) AS total_contracts, sum(volume_eur) AS total_volume_eur,
       count(DISTINCT product_code) AS product_count,
       CASE WHEN max(landed_at) < TIMESTAMPTZ '2026-01-15 00:00:00+00' THEN 'kept'
            WHEN min(landed_at) >= TIMESTAMPTZ '2026-01-15 00:00:00+00' THEN 'inserted'
            ELSE 'updated' END AS last_action
FROM {DATED_ACTIVE_PRODUCT_STATS} GROUP BY ALL
"""


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the most traded contracts."""
    return market.top_category(_read_trading(spark, data_dir))


TOP_CATEGORY_SQL = f"""
SELECT category, sum(traded_contracts) AS total_contracts
FROM {DATED_ACTIVE_PRODUCT_STATS} GROUP BY ALL ORDER BY total_contracts DESC, category LIMIT 1
"""


def segment_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly volume and market share."""
    return market.segment_volume_share(_read_trading(spark, data_dir))


SEGMENT_VOLUME_SHARE_SQL = f"""
SELECT *, total_volume_eur / nullif(sum(total_volume_eur) OVER (PARTITION BY month_start), 0)
          AS volume_share
FROM (
    SELECT date_trunc('month', report_date)::DATE AS month_start, category,
           count(DISTINCT report_date) AS trading_days,
           sum(traded_contracts) AS total_contracts, sum(volume_eur) AS total_volume_eur
    FROM {DATED_ACTIVE_PRODUCT_STATS} GROUP BY ALL)
"""


def market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily put/call ratio and its five-report moving average."""
    return market.market_sentiment(_read_trading(spark, data_dir))


MARKET_SENTIMENT_SQL = f"""
SELECT *, avg(avg_pc_ratio) OVER (PARTITION BY category ORDER BY report_date ROWS 4 PRECEDING)
          AS recent_pc_ratio
FROM (
    SELECT report_date, category, avg(pc_ratio) AS avg_pc_ratio,
           count(*) FILTER (pc_ratio > 1) / count(*) AS put_heavy_share
    FROM {DATED_ACTIVE_PRODUCT_STATS} WHERE pc_ratio IS NOT NULL GROUP BY ALL)
"""


def top_movers_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rank and volume of each day's top 20 products with the previous report."""
    return market.top_movers_rank_change(_read_trading(spark, data_dir))


TOP_MOVERS_RANK_CHANGE_SQL = f"""
WITH ranked AS (
    SELECT report_date, product_code, sum(volume_eur) AS volume,
           row_number() OVER (PARTITION BY report_date ORDER BY volume DESC, product_code) AS place,
           dense_rank() OVER (ORDER BY report_date) AS report_no
    FROM {DATED_ACTIVE_PRODUCT_STATS} GROUP BY report_date, product_code)
SELECT today.report_date, today.place::INTEGER AS volume_rank, today.product_code,
       today.volume AS daily_volume_eur, earlier.place::INTEGER AS previous_rank,
       today.volume - earlier.volume AS volume_change_eur
FROM ranked today
LEFT JOIN ranked earlier
    ON earlier.product_code = today.product_code AND earlier.report_no = today.report_no - 1
WHERE today.place <= 20
"""


def month_to_date_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose reported month-to-date contracts differ from the daily running total."""
    return reconciliation.reconcile_month_to_date(_read_trading(spark, data_dir))


MONTH_TO_DATE_RECONCILIATION_SQL = f"""
SELECT *, reported_mtd - summed_mtd AS difference
FROM (
    SELECT report_date, product_code, max(traded_contracts_month) AS reported_mtd,
           sum(coalesce(sum(traded_contracts), 0)) OVER (
               PARTITION BY product_code, date_trunc('month', report_date) ORDER BY report_date
           ) AS summed_mtd
    FROM {DATED_ACTIVE_PRODUCT_STATS} GROUP BY report_date, product_code)
WHERE abs(difference) > 0.5
"""


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported subtotals against the sums of their product rows."""
    return reconciliation.reconcile_subtotals(_read_statistics(spark, data_dir))


SUBTOTAL_RECONCILIATION_SQL = f"""
SELECT report_date, product_group,
       coalesce(sum(traded_contracts) FILTER (sub_category = 'Sum'), 0) AS reported_contracts,
       coalesce(sum(traded_contracts) FILTER ({IS_PRODUCT}), 0) AS detail_contracts,
       coalesce(sum(volume_eur) FILTER (sub_category = 'Sum'), 0) AS reported_volume_eur,
       coalesce(sum(volume_eur) FILTER ({IS_PRODUCT}), 0) AS detail_volume_eur,
       abs(reported_contracts - detail_contracts) <= 0.5
           AND abs(reported_volume_eur - detail_volume_eur) <= 0.5 AS balanced
FROM (SELECT {COLUMNS_NAN_AS_NULL} FROM daily_stats)
WHERE report_date IS NOT NULL AND product_group IS NOT NULL
GROUP BY report_date, product_group HAVING bool_or(sub_category = 'Sum')
"""


def product_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's attributes."""
    products = cleaning.product_rows(_read_statistics(spark, data_dir))
    return market.product_attribute_history(market.dated(products))


PRODUCT_ATTRIBUTE_HISTORY_SQL = f"""
WITH daily AS (
    SELECT *, [product_name, category, sub_category, product_group] AS description
    FROM daily_stats WHERE report_date IS NOT NULL AND {IS_PRODUCT}
    QUALIFY row_number() OVER (
        PARTITION BY product_code, report_date
        ORDER BY product_name DESC, category DESC, sub_category DESC, product_group DESC) = 1
), starts AS (
    FROM daily
    QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY product_code ORDER BY report_date))
SELECT product_code, (row_number() OVER by_date)::INTEGER AS version_no,
       product_name, category, sub_category, product_group,
       report_date AS valid_from, lead(report_date) OVER by_date AS valid_to
FROM starts WINDOW by_date AS (PARTITION BY product_code ORDER BY report_date)
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistics files that duplicate an earlier file under a different name."""
    return reconciliation.find_duplicate_files(_read_statistics(spark, data_dir))


RESENT_FILES_SQL = f"""
SELECT source_file, landed_at,
       first(source_file) OVER (PARTITION BY content ORDER BY landed_at, source_file)
           AS original_file,
       len(content) AS row_count
FROM (SELECT source_file, min(landed_at) AS landed_at,
             list_sort(list(struct_pack({", ".join(STATISTICS_SCHEMA.names)}))) AS content
      FROM daily_stats GROUP BY source_file)
QUALIFY source_file <> original_file
"""
