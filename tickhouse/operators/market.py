"""Exchange statistics: cleaned tables, aggregates and rankings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.dates import truncate_date
from tickhouse.operators import cleaning
from tickhouse.operators.cleaning import BAD_CODES
from tickhouse.operators.quality import DROP, FAIL, WARN, Rule
from tickhouse.operators.ranking import largest_first, top_n_per_group
from tickhouse.operators.skew import salted_join
from tickhouse.schemas import PRODUCT_COLUMNS, STATISTICS_MEASURES, STATISTICS_SCHEMA
from tickhouse.session import materialize

TRADING_RULES = (
    Rule("valid_traded_contracts", "traded_contracts >= 0", WARN),
    Rule("valid_volume_eur", "volume_eur >= 0", WARN),
    Rule("valid_report_date", "report_date IS NOT NULL", FAIL),
)
PRODUCT_RULES = (Rule("valid_product_code", "product_code IS NOT NULL", DROP),)

CATEGORY_KEYS = ("report_date", "category", "sub_category")
PERFORMANCE_KEYS = ("report_date", *PRODUCT_COLUMNS)

# Maps each total column in the category summary to the daily measure it sums.
CATEGORY_TOTALS = {
    "total_contracts": "traded_contracts",
    "total_contracts_flexible": "traded_contracts_flexible",
    "total_volume_eur": "volume_eur",
    "total_open_interest": "open_interest_prev_day",
    "total_open_interest_eur": "open_interest_eur_prev_day",
}

# Point-in-time measures, which must not be summed across rows for the same product.
SNAPSHOT_MEASURES = {
    "mtd_contracts": "traded_contracts_month",
    "ytd_contracts": "traded_contracts_year",
    "mtd_volume_eur": "volume_eur_month",
    "ytd_volume_eur": "volume_eur_year",
    "open_interest": "open_interest_prev_day",
    "open_interest_eur": "open_interest_eur_prev_day",
    "pc_ratio": "pc_ratio",
}


def daily_trading(raw: DataFrame, bad_codes: Iterable[str] = BAD_CODES) -> DataFrame:
    """Return product rows with any reported activity, replacing NaN measures with null."""
    active = cleaning.filter_active_rows(cleaning.product_rows(raw, bad_codes))
    return cleaning.nan_to_null(active, STATISTICS_MEASURES)


def drop_ingestion_metadata(trading: DataFrame) -> DataFrame:
    """Drop ingestion metadata, keeping only the columns reported by the exchange."""
    return cleaning.project_columns(trading, STATISTICS_SCHEMA.names)


def dated(df: DataFrame) -> DataFrame:
    """Keep the rows that have a report date."""
    return df.filter(F.col("report_date").isNotNull())


def build_product_dimension(
    raw: DataFrame, bad_codes: Iterable[str] = BAD_CODES
) -> DataFrame:
    """Return the distinct attribute combinations for each product, including untraded products."""
    return (
        cleaning.product_rows(raw, bad_codes)
        .select(
            "product_code", "product_name", "product_group", "sub_category", "category"
        )
        .distinct()
    )


def category_summary(trading: DataFrame) -> DataFrame:
    """Compute daily totals per category and sub-category for the measures present in ``trading``."""
    totals = {
        total: measure
        for total, measure in CATEGORY_TOTALS.items()
        if measure in trading.columns
    }
    return trading.groupBy(*CATEGORY_KEYS).agg(
        *(F.sum(measure).alias(total) for total, measure in totals.items()),
        F.count_distinct("product_code").alias("product_count"),
        F.avg("pc_ratio").alias("avg_pc_ratio"),
    )


def product_performance(trading: DataFrame) -> DataFrame:
    """Return each product's daily volume with its reported MTD/YTD figures and open interest."""
    return trading.groupBy(*PERFORMANCE_KEYS).agg(
        F.sum("traded_contracts").alias("daily_contracts"),
        F.sum("volume_eur").alias("daily_volume_eur"),
        *(F.max(measure).alias(name) for name, measure in SNAPSHOT_MEASURES.items()),
    )


def top_movers(performance: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` products per day by EUR volume, breaking ties by product attributes."""
    sort_order = largest_first("daily_volume_eur", *PRODUCT_COLUMNS)
    return top_n_per_group(
        performance, ["report_date"], sort_order, n, "volume_rank"
    ).select(
        "report_date",
        "volume_rank",
        "product_code",
        "product_name",
        "category",
        "daily_contracts",
        "daily_volume_eur",
        "open_interest_eur",
    )


def order_by_rank(movers: DataFrame) -> DataFrame:
    """Sort by volume rank, then report date, for display."""
    return movers.orderBy("volume_rank", "report_date")


def top_category(trading: DataFrame) -> DataFrame:
    """Return the category with the most traded contracts across all dates."""
    totals = trading.groupBy("category").agg(
        F.sum("traded_contracts").alias("total_contracts")
    )
    return totals.orderBy(*largest_first("total_contracts", "category")).limit(1)


def segment_volume_share(trading: DataFrame) -> DataFrame:
    """Compute monthly volume and market share per category."""
    month = truncate_date("report_date", "month").alias("month_start")
    segments = trading.groupBy(month, "category").agg(
        F.count_distinct("report_date").alias("trading_days"),
        F.sum("traded_contracts").alias("total_contracts"),
        F.sum("volume_eur").alias("total_volume_eur"),
    )
    # Window partitions stay small: one row per category.
    market_volume = F.sum("total_volume_eur").over(Window.partitionBy("month_start"))
    return segments.withColumn(
        "volume_share", F.try_divide("total_volume_eur", market_volume)
    )


def market_sentiment(trading: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each category's daily put/call ratio and rolling mean over ``window_size`` reports.

    ``put_heavy_share`` is the fraction of rows with more puts than calls.
    """
    ratio = F.col("pc_ratio")
    daily_ratios = (
        trading.filter(ratio.isNotNull())
        .groupBy("report_date", "category")
        .agg(
            F.avg(ratio).alias("avg_pc_ratio"),
            F.avg((ratio > 1).cast("int")).alias("put_heavy_share"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("report_date")
    rolling_window = category_window.rowsBetween(1 - window_size, 0)
    return daily_ratios.withColumn(
        "recent_pc_ratio", F.avg("avg_pc_ratio").over(rolling_window)
    )


def top_movers_rank_change(trading: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's top ``n`` product codes with their previous-report rank and volume change.

    A previous rank can be far outside the top ``n``. It is computed by counting higher-ranked
    codes, because ranking every code would sort a whole day's data in a single task.
    """
    volumes = materialize(
        trading.groupBy("report_date", "product_code").agg(
            F.sum("volume_eur").alias("volume")
        ),
        "product-volumes",
    )
    sort_order = largest_first("volume", "product_code")
    top_products = top_n_per_group(
        volumes, ["report_date"], sort_order, n, "volume_rank"
    )
    # From here on, everything except ``volumes`` is small: at most n rows per calendar day.
    prior_days_window = Window.orderBy(F.unix_date("report_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    top_products = top_products.withColumn(
        "previous_date", F.max("report_date").over(prior_days_window)
    )

    history = volumes.toDF("previous_date", "previous_code", "previous_volume")
    history = history.withColumn("product_code", F.col("previous_code"))
    top_products = materialize(
        top_products.join(history, ["previous_date", "product_code"], "left"), "leaders"
    )
    previous_ranks = _compute_previous_ranks(
        top_products.filter(F.col("previous_code").isNotNull()), volumes
    )
    return top_products.join(
        previous_ranks, ["previous_date", "previous_code"], "left"
    ).select(
        "report_date",
        "volume_rank",
        "product_code",
        F.col("volume").alias("daily_volume_eur"),
        "previous_rank",
        (F.col("volume") - F.col("previous_volume")).alias("volume_change_eur"),
    )


def _compute_previous_ranks(top_products: DataFrame, volumes: DataFrame) -> DataFrame:
    """Rank a small set of products on their previous date by counting rows at or above each."""
    peers = volumes.toDF("previous_date", "rival_code", "rival_volume")
    volume = F.col("previous_volume")
    peer_volume = F.col("rival_volume")
    ranks_at_or_above = F.when(
        peer_volume.eqNullSafe(volume), F.col("rival_code") <= F.col("previous_code")
    ).otherwise(volume.isNull() | (peer_volume > volume))
    return (
        salted_join(peers, top_products, ["previous_date"])
        .filter(ranks_at_or_above)
        .groupBy("previous_date", "previous_code")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )


def product_attribute_history(products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product attributes for point-in-time lookups.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Same-day conflicts
    resolve to the maximum attribute struct, so the window processes one row per code and day.
    """
    attributes = F.struct("product_name", "category", "sub_category", "product_group")
    daily_attributes = products.groupBy("product_code", "report_date").agg(
        F.max(attributes).alias("description")
    )
    product_window = Window.partitionBy("product_code").orderBy("report_date")
    return (
        daily_attributes.withColumn(
            "unchanged",
            F.col("description").eqNullSafe(F.lag("description").over(product_window)),
        )
        .filter(~F.col("unchanged"))
        .select(
            "product_code",
            F.row_number().over(product_window).alias("version_no"),
            "description.*",
            F.col("report_date").alias("valid_from"),
            F.lead("report_date").over(product_window).alias("valid_to"),
        )
    )
