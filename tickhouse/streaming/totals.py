"""Incrementally updated running totals: net positions and daily sales per country.

State is kept in the stored table. Each micro-batch is aggregated as a batch query, so Spark can
pre-aggregate before a join and adapt to skew. Only the affected totals are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.events import POSITION_KEYS, net_positions
from tickhouse.operators.sales import sales_by_day_and_country
from tickhouse.operators.skew import build_key_prefilter
from tickhouse.session import materialize
from tickhouse.sources.stored_table import StoredTable
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.event_tables import append_deduplicated_events
from tickhouse.streaming.runner import for_each_batch

POSITION_INPUT_COLUMNS = (
    "event_id",
    "committed_at",
    "timestamp_utc",
    *POSITION_KEYS,
    "side",
    "filled_quantity",
)


def track_net_positions(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain the net position per participant and instrument from deduplicated events."""
    events_table = warehouse.stored("counted_events")
    positions_table = warehouse.stored("net_positions")

    def update_positions(new_events: DataFrame, batch_id: int) -> None:
        add_to_totals(
            positions_table,
            net_positions(new_events),
            POSITION_KEYS,
            batch_id,
            ["last_fill_at"],
        )

    checkpoint = warehouse.checkpoint("net_positions")
    append_deduplicated_events(
        events.select(*POSITION_INPUT_COLUMNS),
        events_table,
        checkpoint,
        then=update_positions,
    )
    return positions_table.read_or_empty(net_positions(events).schema)


def track_sales_by_country(
    transactions: DataFrame, customers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Maintain daily sales per country from a transaction stream and a static customer table."""
    totals_table = warehouse.stored("sales_by_country")

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = sales_by_day_and_country(batch_df, customers)
        add_to_totals(totals_table, increments_df, ["sale_day", "country"], batch_id)

    for_each_batch(
        transactions, warehouse.checkpoint("sales_by_country"), update_totals
    )
    return totals_table.read_or_empty(
        sales_by_day_and_country(transactions, customers).schema
    )


def add_to_totals(
    table: StoredTable,
    increments_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    max_value_columns: Sequence[str] = (),
) -> None:
    """Add a batch's sums to the stored totals, taking the maximum for ``max_value_columns``."""
    if not batch_id:
        table.upsert(increments_df, keys, batch_id)
        return
    increments_df = materialize(increments_df, "increments")
    stored_df = table.read(
        batch_id - 1, where=build_key_prefilter(increments_df, *keys)
    )
    agg_exprs = [
        (F.max(name) if name in max_value_columns else F.sum(name))
        .cast(data_type)
        .alias(name)
        for name, data_type in increments_df.dtypes
        if name not in keys
    ]
    totals_df = (
        increments_df.withColumn("changed", F.lit(True))
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs, F.bool_or("changed").alias("changed"))
    )
    table.upsert(totals_df.filter("changed").drop("changed"), keys, batch_id)
