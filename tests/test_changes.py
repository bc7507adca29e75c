"""Merging event corrections, and producing and consuming change feeds."""

import pytest

from tests.helpers import (
    NAN,
    assert_same_rows,
    at,
    make_frame,
    make_table,
    physical_plan,
    rows,
)
from tickhouse.operators import changes
from tickhouse.operators.changes import EVENT_VALUE_COLUMNS
from tickhouse.operators.events import deduplicate_events
from tickhouse.plans import event_corrections, event_feed
from tickhouse.sources.tables import read_table


@pytest.fixture
def snapshot(spark, awkward_dir):
    events = deduplicate_events(read_table(spark, awkward_dir, "trading_events"))
    return events.select("event_id", *EVENT_VALUE_COLUMNS)


@pytest.fixture
def corrections(spark, awkward_dir):
    return read_table(spark, awkward_dir, "event_changes")


def test_change_feed_treats_null_and_nan_as_values(spark):
    schema = "key string, value double"
    before = [("same", NAN), ("filled", None), ("gone", None), (None, 1.0)]
    after = [("same", NAN), ("filled", 2.0), ("new", None), (None, 1.0)]
    feed = changes.compute_change_feed(
        make_frame(spark, schema, before), make_frame(spark, schema, after), ["key"]
    )
    assert rows(feed) == [
        ("filled", "update_postimage", 2.0),
        ("filled", "update_preimage", None),
        ("gone", "delete", None),
        ("new", "insert", None),
    ]


def test_merge_is_order_independent_and_idempotent(warehouse, snapshot, corrections):
    event_corrections.init_corrected_events(warehouse, snapshot)
    for remainder in (2, 0, 2, 1):
        event_corrections.merge_changes(
            warehouse, corrections.filter(f"pmod(change_id, 3) = {remainder}")
        )
    merged = event_corrections.corrected_events(warehouse).drop("last_change_id")
    assert_same_rows(rows(merged), rows(changes.apply_changes(snapshot, corrections)))
    assert warehouse.stored(event_corrections.CORRECTED_EVENTS).appended_by(3).isEmpty()


def test_change_log_replay_reproduces_final_table(
    as_if_large, warehouse, snapshot, corrections
):
    event_corrections.write_change_log(warehouse, snapshot, corrections)
    sort_columns = ("changed_at", "change_id", "_change_type", "event_id")
    log = rows(
        event_corrections.read_change_log(warehouse),
        *sort_columns,
        *EVENT_VALUE_COLUMNS,
    )

    table = {row[0]: row for row in rows(snapshot)}
    for _, _, change_type, *image in sorted(
        log, key=lambda row: (*row[:2], "post" in row[2])
    ):
        if change_type in ("delete", "update_preimage"):
            assert_same_rows([table.pop(image[0])], [tuple(image)])
        else:
            assert image[0] not in table
            table[image[0]] = tuple(image)
    assert_same_rows(
        list(table.values()), rows(changes.apply_changes(snapshot, corrections))
    )

    since = at("2026-02-23T01:00")
    recent_changes = event_corrections.read_change_log(warehouse, since)
    assert rows(recent_changes, *sort_columns) == [
        row[:4] for row in log if row[0] >= since
    ]


def test_daily_totals_shuffle_events_once(as_if_large, snapshot, corrections):
    plan = physical_plan(changes._compute_daily_deltas(snapshot, corrections))
    events_subplan = plan.partition("SortMergeJoin")[2].partition("FileScan")[0]
    assert events_subplan.count("Exchange") == 1


@pytest.mark.parametrize(
    "crashing", ["corrected_events", "corrected_event_feed", "instrument_totals"]
)
def test_consumer_counts_net_changes_exactly_once_after_crash(
    spark, warehouse, crash_after, crashing
):
    def merge_and_consume(version: int, *records: tuple) -> list[tuple]:
        columns = "change_id", "event_id", "change_op", "filled_quantity"
        delivery = [dict(zip(columns, record)) for record in records]
        changes_df = make_table(
            spark,
            "event_changes",
            delivery,
            changed_at=at("2026-02-01"),
            fill_price=NAN,
        )
        event_feed.merge_delivery(warehouse, changes_df, version)
        return rows(event_feed.consume_feed(warehouse))

    events = [
        {"event_id": event_id, "instrument_isin": isin}
        for event_id, isin in zip("abc", "XXY")
    ]
    initial_df = make_table(
        spark, "trading_events", events, filled_quantity=5, fill_price=NAN
    )
    event_corrections.init_corrected_events(warehouse, initial_df)
    batch = (
        (1, "a", "UPSERT", 9),
        (2, "a", "UPSERT", 7),
        (3, "b", "DELETE"),
        (4, "c", "UPSERT", 5),
    )
    crash_after(crashing)
    with pytest.raises(ConnectionError):
        merge_and_consume(1, *batch)
    assert merge_and_consume(1, *batch) == [
        ("X", 2, 1, 1, 1, 7, 1),
        ("Y", 1, 0, 0, 1, 5, 0),
    ]
    assert merge_and_consume(
        2, (5, "b", "UPSERT", 1), (6, "new", "UPSERT"), (7, "unknown", "DELETE")
    ) == [
        (None, 1, 0, 0, 1, 0, 2),
        ("X", 3, 1, 1, 2, 8, 2),
        ("Y", 1, 0, 0, 1, 5, 0),
    ]
