"""Maintain the corrected events table and its change log."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.changes import (
    DELETE,
    EVENT_VALUE_COLUMNS,
    build_change_log,
    get_latest_changes,
)
from tickhouse.operators.skew import build_key_prefilter
from tickhouse.sources.warehouse import Warehouse

CORRECTED_EVENTS = "corrected_events"
CHANGE_LOG = "event_change_log"


def init_corrected_events(warehouse: Warehouse, snapshot: DataFrame) -> None:
    """Initialise the merge target from a snapshot of unique events, unless it already exists."""
    table = warehouse.stored(CORRECTED_EVENTS)
    initial_metadata = {
        "last_change_id": F.lit(None).cast("bigint"),
        "last_changed_at": F.lit(None).cast("timestamp"),
        "deleted": F.lit(False),
    }
    if not table.next_version():
        table.replace(snapshot.withColumns(initial_metadata))


def merge_changes(
    warehouse: Warehouse, changes: DataFrame, version: int | None = None
) -> None:
    """Merge a batch of inserts, updates and deletes, writing only the events that change.

    Each event records its latest change, and deletes are kept as tombstones. Late-arriving older
    changes are therefore ignored, so merges are idempotent and order-independent. Each merge
    creates a table ``version``; replaying the latest version is a no-op.
    """
    table = warehouse.stored(CORRECTED_EVENTS)
    target = table.read(where=build_key_prefilter(changes, "event_id"))
    changed_at = F.col("changed_at")
    last_changed_at = F.col("last_changed_at")
    is_newer = (
        last_changed_at.isNull()
        | (changed_at > last_changed_at)
        | (
            (changed_at == last_changed_at)
            & (F.col("change_id") > F.col("last_change_id"))
        )
    )
    change_metadata = {
        "last_change_id": F.col("change_id"),
        "last_changed_at": changed_at,
        "deleted": F.col("change_op") == DELETE,
    }
    candidates = get_latest_changes(changes).join(
        target.drop(*EVENT_VALUE_COLUMNS), "event_id", "left"
    )
    updates = candidates.filter(is_newer)
    table.upsert(
        updates.withColumns(change_metadata).select(target.columns),
        ["event_id"],
        version,
    )


def corrected_events(warehouse: Warehouse) -> DataFrame:
    """Return non-deleted events, each with the ``last_change_id`` that set its values, if any."""
    events = warehouse.stored(CORRECTED_EVENTS).read()
    return events.filter(~F.col("deleted")).drop("deleted", "last_changed_at")


def write_change_log(
    warehouse: Warehouse, snapshot: DataFrame, changes: DataFrame
) -> None:
    """Overwrite the change log, sorting each file by time so incremental reads can skip data."""
    log = build_change_log(snapshot, changes).sortWithinPartitions(
        "changed_at", "change_id"
    )
    warehouse.materialize_view(
        log, CHANGE_LOG, "The row images of every correction to an event."
    )


def read_change_log(
    warehouse: Warehouse, since: dt.datetime | None = None
) -> DataFrame:
    """Read the change log, optionally keeping only changes at or after ``since``."""
    log = warehouse.stored(CHANGE_LOG).read()
    return log if since is None else log.filter(F.col("changed_at") >= since)
