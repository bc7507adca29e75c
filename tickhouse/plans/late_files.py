"""Incremental refresh of the daily summary from new and late-arriving files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators import market
from tickhouse.operators.cleaning import BAD_CODES
from tickhouse.operators.skew import salted_join
from tickhouse.plans.market_refresh import DATE_COLUMN
from tickhouse.sources.warehouse import Warehouse

SUMMARY = "gold_daily_summary"
# A delivery is identified by its source file, landing time and report date.
_DELIVERY_KEYS = ["source_file", "landed_at", DATE_COLUMN]


def refresh_daily_summary(
    warehouse: Warehouse,
    raw: DataFrame,
    run_no: int | None = None,
    bad_codes: Sequence[str] = BAD_CODES,
) -> DataFrame:
    """Upsert the groups affected by unprocessed deliveries and return the summary.

    ``raw`` holds the full history. Deliveries are tracked by ``source_file`` and ``landed_at``, so
    they may arrive out of order. Affected dates are fully recomputed and only those partitions are
    overwritten, which keeps distinct counts exact and prevents double counting on reruns.
    ``last_action`` shows whether this run ``inserted``, ``updated`` or ``kept`` a group. Run
    numbers start at 1, and repeating the latest ``run_no`` is a no-op.
    """
    summary = warehouse.stored(SUMMARY)
    delivery_log = warehouse.stored(f"{SUMMARY}_deliveries")
    version = summary.next_version() if run_no is None else run_no - 1

    unprocessed = market.dated(raw).select(_DELIVERY_KEYS).distinct()
    if version:
        unprocessed = unprocessed.join(
            delivery_log.read(version - 1), _DELIVERY_KEYS, "left_anti"
        )
    delivery_log.append(unprocessed, version)
    new_deliveries = delivery_log.appended_by(version).withColumn("is_new", F.lit(True))

    # Collects at most one value per calendar day. Literal dates enable partition pruning on ``raw``.
    affected_days = new_deliveries.select(F.unix_date(DATE_COLUMN)).distinct().collect()
    affected_rows = raw.filter(
        F.col(DATE_COLUMN).isin(
            [F.date_from_unix_date(F.lit(day)) for (day,) in affected_days]
        )
    )
    trading = salted_join(
        market.daily_trading(affected_rows, bad_codes),
        new_deliveries,
        _DELIVERY_KEYS,
        "left",
    )
    is_new = F.isnotnull("is_new")
    aggregates = trading.groupBy(*market.CATEGORY_KEYS).agg(
        F.sum("traded_contracts").alias("total_contracts"),
        F.sum("volume_eur").alias("total_volume_eur"),
        F.count_distinct("product_code").alias("product_count"),
        F.when(F.bool_and(is_new), "inserted")
        .when(F.bool_or(is_new), "updated")
        .alias("action"),
        F.lit(version).alias("version"),
    )
    summary.replace_partitions(aggregates, DATE_COLUMN, version)

    last_action = F.coalesce(
        F.when(F.col("version") == version, F.col("action")), F.lit("kept")
    )
    return (
        summary.read(version)
        .withColumn("last_action", last_action)
        .drop("action", "version")
    )
