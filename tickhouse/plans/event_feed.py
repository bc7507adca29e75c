"""Change data feed for the corrected event table, and a consumer that reads only that feed.

Version n of the feed holds the net changes from version n of the table, and version n of the totals
includes them. Each table's version therefore acts as its checkpoint. It is committed atomically
with the rows, so a repeated or resumed run processes only the missing versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.changes import compute_change_feed, filter_affected_events
from tickhouse.operators.skew import build_key_prefilter
from tickhouse.plans.event_corrections import CORRECTED_EVENTS, merge_changes
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.totals import add_to_totals

EVENT_FEED = "corrected_event_feed"
INSTRUMENT_TOTALS = "instrument_totals"


def merge_delivery(
    warehouse: Warehouse, changes: DataFrame, version: int | None = None
) -> None:
    """Merge a batch of corrections as the table's next ``version`` and publish its change feed."""
    merge_changes(warehouse, changes, version)
    publish_feed(warehouse)


def publish_feed(warehouse: Warehouse) -> None:
    """Append the inserts, deletes and update pre- and post-images of each unpublished version."""
    table = warehouse.stored(CORRECTED_EVENTS)
    feed = warehouse.stored(EVENT_FEED)
    for version in range(feed.next_version(), table.next_version()):
        appended = table.appended_by(version)
        if version:
            previous = filter_affected_events(
                appended,
                table.read(version - 1, build_key_prefilter(appended, "event_id")),
            )
            changes = compute_change_feed(
                _exclude_soft_deleted(previous),
                _exclude_soft_deleted(appended),
                ["event_id"],
            )
        else:
            changes = _exclude_soft_deleted(appended).withColumn(
                "_change_type", F.lit("insert")
            )
        feed.append(changes, version)


def consume_feed(warehouse: Warehouse) -> DataFrame:
    """Apply unprocessed feed versions to the per-instrument totals and return the totals.

    Only instruments present in a version are written. A null instrument forms its own group.
    """
    feed = warehouse.stored(EVENT_FEED)
    totals = warehouse.stored(INSTRUMENT_TOTALS)
    change_type = F.col("_change_type")
    sign = (
        F.when(change_type.isin("insert", "update_postimage"), 1)
        .otherwise(-1)
        .cast("bigint")
    )
    for version in range(totals.next_version(), feed.next_version()):
        increments = (
            feed.appended_by(version)
            .groupBy("instrument_isin")
            .agg(
                F.count_if(change_type == "insert").alias("insert_count"),
                F.count_if(change_type == "update_postimage").alias("update_count"),
                F.count_if(change_type == "delete").alias("delete_count"),
                F.sum(sign).alias("event_count"),
                F.sum(sign * F.zeroifnull("filled_quantity")).alias(
                    "total_filled_quantity"
                ),
                F.lit(version).alias("last_version"),
            )
        )
        add_to_totals(
            totals, increments, ["instrument_isin"], version, ["last_version"]
        )
    return totals.read()


def _exclude_soft_deleted(events: DataFrame) -> DataFrame:
    return events.filter(~F.col("deleted")).drop(
        "deleted", "last_change_id", "last_changed_at"
    )
