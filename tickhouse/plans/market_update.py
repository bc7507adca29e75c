"""Incremental refresh of exchange statistics, for histories too large to rebuild daily.

All tables are partitioned by report date. New rows are cleaned once and appended. Summaries and the
ranking are rewritten only for the affected dates, without listing files in other partitions.
Previously cleaned rows are not reprocessed; after changing the rules or bad codes, rebuild in a
new location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickhouse.operators import market
from tickhouse.operators.cleaning import BAD_CODES
from tickhouse.operators.quality import Rule, apply_rules
from tickhouse.plans.checked_tables import append_validated
from tickhouse.plans.market_refresh import (
    DATE_COLUMN,
    RAW_STATISTICS,
    ingest_statistics,
)
from tickhouse.session import run_concurrently
from tickhouse.sources.warehouse import Warehouse

TRADING = "current_daily_trading"
CATEGORY_SUMMARY = "current_category_summary"
PRODUCT_PERFORMANCE = "current_product_performance"
TOP_MOVERS = "current_top_movers"


def update_market(
    warehouse: Warehouse,
    landing: str,
    bad_codes: Sequence[str] = BAD_CODES,
    rules: Sequence[Rule] = market.TRADING_RULES,
) -> DataFrame:
    """Load new files from ``landing``, recompute the affected dates and return the ranking.

    The results match a full refresh. A row that violates a fail-level rule aborts the run before
    any of these tables is modified. Rerun the job to resume after an interruption.
    """
    table_names = (
        RAW_STATISTICS,
        TRADING,
        CATEGORY_SUMMARY,
        PRODUCT_PERFORMANCE,
        TOP_MOVERS,
    )
    raw, trading, categories, performance, top_movers = map(
        warehouse.stored, table_names
    )

    def process_version(version: int) -> None:
        cleaned = market.drop_ingestion_metadata(
            market.daily_trading(raw.appended_by(version), bad_codes)
        )
        append_validated(
            warehouse, apply_rules(cleaned, rules), TRADING, version, DATE_COLUMN
        )
        affected_rows = trading.read(version, partitions=trading.partitions_of(version))
        run_concurrently(
            warehouse.spark,
            lambda: categories.replace_partitions(
                market.category_summary(affected_rows), DATE_COLUMN, version
            ),
            lambda: performance.replace_partitions(
                market.product_performance(affected_rows), DATE_COLUMN, version
            ),
        )
        top_movers.replace_partitions(
            market.top_movers(performance.appended_by(version)), DATE_COLUMN, version
        )

    statistics = ingest_statistics(warehouse, landing)
    # All tables track the raw table's versions. The ranking is written last, so it is the checkpoint.
    for version in range(top_movers.next_version(), raw.next_version()):
        process_version(version)
    ranking_schema = market.top_movers(market.product_performance(statistics)).schema
    return market.order_by_rank(top_movers.read_or_empty(ranking_schema))
