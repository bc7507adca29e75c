"""Tests for streaming jobs: late data, restarts and crashes between writes in a micro-batch."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    at,
    day,
    collect_stage_metrics,
    make_table,
    physical_plan,
    rows,
)
from tickhouse.plans import event_corrections
from tickhouse.sources import tables
from tickhouse.sources.tables import read_table, stream_table, table_path
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming import corrections, event_tables, monitors, totals
from tickhouse.streaming.replay import deliveries, replay_in_order
from tickhouse.streaming.runner import stream_to_table


def _timestamp_at(minutes: float) -> dt.datetime:
    return at("2026-02-02T10:00") + dt.timedelta(minutes=minutes)


def _make_event(event_id: str, minutes: float = 0, **fields) -> dict:
    return {"event_id": event_id, "timestamp_utc": _timestamp_at(minutes), **fields}


@pytest.fixture
def events(feed):
    fill = {
        "participant_id": "M",
        "instrument_isin": "X",
        "side": "BUY",
        "filled_quantity": 5,
    }
    return feed(
        "trading_events", committed_at=_timestamp_at(0), quantity=5, price="1", **fill
    )


def test_delivery_split_preserves_all_rows(spark):
    timestamps = [None, _timestamp_at(0), _timestamp_at(1), _timestamp_at(2)]
    df = make_table(
        spark, "trading_events", [{"committed_at": ts} for ts in timestamps]
    )
    first_batch, second_batch = deliveries(df, "committed_at")
    assert rows(first_batch, "committed_at") == [(_timestamp_at(0),)]
    assert second_batch.count() == 3


def test_delivery_split_predicate_is_pushed_down(spark, sample_dir):
    first_batch, _ = deliveries(
        read_table(spark, sample_dir, "event_changes"), "changed_at"
    )
    assert "LessThan(changed_at," in physical_plan(first_batch)


def test_table_copy_resumes_and_is_noop_without_new_rows(spark, warehouse):
    source = warehouse.create_typed_table("source", spark.range(1).schema, "")
    for run_no, new_row_count in enumerate([2, 1, 0], start=1):
        spark.range(new_row_count).write.insertInto(source)
        copied = event_tables.stream_table_copy(warehouse, "source", "target", run_no)
    assert rows(copied) == [(0, 1), (0, 2), (1, 1)]


def test_every_event_is_either_valid_or_quarantined(warehouse, events):
    event_tables.validate_events(
        events(_make_event("a"), _make_event("b", quantity=None)), warehouse
    )
    quarantine = event_tables.validate_events(
        events(_make_event("c", price="12,5")), warehouse
    )
    assert rows(warehouse.table_scan("valid_events"), "event_id") == [("a",)]
    assert rows(quarantine, "event_id", "side", "broken_rules") == [
        ("b", "BUY", "positive_quantity,fill_within_quantity"),
        ("c", "BUY", "numeric_price"),
    ]


def test_validation_is_idempotent_after_crash_between_writes(
    warehouse, events, crash_after
):
    stream = events(_make_event("a"), _make_event("b", quantity=0))
    crash_after("valid_events")
    with pytest.raises(ConnectionError):
        event_tables.validate_events(stream, warehouse)
    assert rows(event_tables.validate_events(stream, warehouse), "event_id") == [("b",)]
    assert rows(warehouse.table_scan("valid_events"), "event_id") == [("a",)]


def test_deduplication_keeps_earliest_event_within_batch_and_after_crash(
    warehouse, events, crash_after
):
    duplicate = _make_event("a", committed_at=_timestamp_at(99), venue="copy")
    event_tables.deduplicate_events(
        events(duplicate, _make_event("a", venue="first")), warehouse
    )
    crash_after("unique_events")
    with pytest.raises(ConnectionError):
        event_tables.deduplicate_events(events(duplicate, _make_event("b")), warehouse)
    deduplicated = event_tables.deduplicate_events(events(_make_event("b")), warehouse)
    assert rows(deduplicated, "event_id", "venue") == [("a", "first"), ("b", None)]


def test_window_counts_very_late_event_exactly_once(warehouse, events, crash_after):
    monitors.monitor_venues(
        events(_make_event("a", latency_ms=1), _make_event("b", 600_000)), warehouse
    )
    crash_after("venue_windows")
    with pytest.raises(ConnectionError):
        monitors.monitor_venues(events(_make_event("c", 4.99, latency_ms=4)), warehouse)
    windows = monitors.monitor_venues(events(_make_event("d", latency_ms=7)), warehouse)
    assert rows(windows, "window_start", "row_count", "avg_latency_ms") == [
        (_timestamp_at(0), 3, 4.0),
        (_timestamp_at(600_000), 1, None),
    ]


def test_caller_watermark_drops_late_events_and_retains_closed_windows(
    warehouse, events
):
    for batch in (
        [_make_event("a"), _make_event("b", 600)],
        [_make_event("too late"), _make_event("c", 601)],
    ):
        stream = events(*batch).withWatermark("timestamp_utc", "1 hour")
        windows = monitors.monitor_venues(stream, warehouse)
    assert rows(windows, "window_start", "row_count") == [
        (_timestamp_at(0), 1),
        (_timestamp_at(600), 2),
    ]


def test_stream_table_reads_parquet_directory(spark, warehouse, tmp_path):
    make_table(spark, "event_changes", [{}] * 3).write.parquet(
        table_path(tmp_path, "event_changes")
    )
    stream = stream_table(spark, str(tmp_path), "event_changes")
    assert stream_to_table(stream, warehouse, "copy", "").count() == 3


def test_late_event_merges_two_sessions(warehouse, events):
    assert (
        monitors.track_sessions(
            events(_make_event("a", 10), _make_event("b", 70)), warehouse
        ).count()
        == 2
    )
    sessions = monitors.track_sessions(events(_make_event("c", 40)), warehouse)
    assert rows(sessions) == [("M", _timestamp_at(10), _timestamp_at(70), 3, 0, 15)]


def test_alert_threshold_ignores_duplicates_and_counts_late_events(warehouse, events):
    a, b, c = (
        _make_event(event_id, m, flag_suspicious=True)
        for event_id, m in zip("abc", (0, 59, 30))
    )
    assert rows(monitors.alert_on_suspicious_events(events(a, a, b), warehouse)) == []
    alerts = monitors.alert_on_suspicious_events(events(b, c), warehouse)
    assert rows(alerts) == [
        (_timestamp_at(0), "M", 3, _timestamp_at(0), _timestamp_at(59))
    ]


@pytest.mark.parametrize("table", ["counted_events", "net_positions"])
def test_crash_after_either_write_does_not_double_count_fills(
    warehouse, events, crash_after, table
):
    totals.track_net_positions(events(_make_event("a", 9)), warehouse)
    stream = events(_make_event("a", 9), _make_event("b", side="SELL"))
    crash_after(table)
    with pytest.raises(ConnectionError):
        totals.track_net_positions(stream, warehouse)
    assert rows(totals.track_net_positions(stream, warehouse)) == [
        ("M", "X", 5, 5, 0, _timestamp_at(9))
    ]


def test_corrections_match_events_regardless_of_arrival_order(
    warehouse, events, feed, crash_after
):
    changes = feed("event_changes", change_op="UPSERT", changed_at=_timestamp_at(60))
    early_change = changes({"change_id": 1, "event_id": "b"})
    assert (
        rows(
            corrections.match_corrections(
                events(_make_event("a")), early_change, warehouse
            )
        )
        == []
    )

    streams = events(_make_event("b", 60)), changes({"change_id": 2, "event_id": "a"})
    crash_after("correction_lookups")
    with pytest.raises(ConnectionError):
        corrections.match_corrections(*streams, warehouse)
    matches = corrections.match_corrections(*streams, warehouse)
    assert rows(matches, "change_id", "delay_micros") == [(1, 0), (2, 3_600_000_000)]
    after_redelivery = corrections.match_corrections(
        events(_make_event("b", 60)), changes(), warehouse
    )
    assert rows(after_redelivery) == rows(matches)


def test_sales_batch_rewrites_only_affected_days(spark, warehouse, feed):
    customers = make_table(
        spark, "sales_customers", [{"customer_id": 1, "country": "Peru"}] * 2
    )
    sales = feed("sales_transactions", customer_id=1, total_price=Decimal("1.50"))
    monday_sale = {"date_time": _timestamp_at(0)}
    tuesday_sale = {"date_time": _timestamp_at(1440)}
    totals.track_sales_by_country(
        sales(monday_sale, tuesday_sale), customers, warehouse
    )
    daily_totals = totals.track_sales_by_country(
        sales(monday_sale), customers, warehouse
    )
    assert rows(daily_totals) == [
        (day("2026-02-02"), "Peru", 4, None, Decimal("6.00")),
        (day("2026-02-03"), "Peru", 2, None, Decimal("3.00")),
    ]
    assert warehouse.stored("sales_by_country").appended_by(1).count() == 1


@pytest.mark.parametrize(
    "job",
    [
        event_tables.deduplicate_events,
        lambda stream, warehouse: stream_to_table(stream, warehouse, "copy", ""),
    ],
    ids=["stored table", "file sink"],
)
def test_existing_sink_rejects_stream_with_new_checkpoint(
    warehouse, events, monkeypatch, job
):
    job(events(_make_event("a")), warehouse)
    monkeypatch.setattr(
        warehouse, "checkpoint", lambda name: f"{warehouse.location}/fresh/{name}"
    )
    with pytest.raises(ValueError, match="another stream"):
        job(events(_make_event("b")), warehouse)


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, warehouse, monkeypatch, tmp_path
):
    source_dir = table_path(tmp_path, "trading_events")
    for minute in (2, 0, 1):
        event_df = make_table(
            spark,
            "trading_events",
            [_make_event("a", committed_at=_timestamp_at(minute))],
        )
        event_df.coalesce(1).write.parquet(source_dir, mode="append")
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
    monkeypatch.setattr(
        tables,
        "BATCH_BYTES_PER_CORE",
        total_bytes // 3 // spark.sparkContext.defaultParallelism,
    )

    event_tables.validate_events(
        stream_table(spark, str(tmp_path), "trading_events"), warehouse
    )
    assert warehouse.stored("valid_events").next_version() == 3
    for stream in replay_in_order(
        read_table(spark, str(tmp_path), "trading_events"), "committed_at"
    ):
        deduplicated = event_tables.deduplicate_events(stream, warehouse)
    assert warehouse.stored("unique_events").next_version() >= 3
    assert rows(deduplicated, "committed_at") == [(_timestamp_at(0),)]


def _run_merge_changes(stream, warehouse):
    source_df = stream.sparkSession.read.parquet(f"{warehouse.location}/source")
    event_corrections.init_corrected_events(
        warehouse, source_df.select(*source_df.columns[:18])
    )
    changes = source_df.filter("change_id < 0").select(
        tables.TABLE_SCHEMAS["event_changes"].names
    )
    event_corrections.merge_changes(warehouse, changes)


def _run_match_corrections(stream, warehouse):
    # Changes with odd IDs reference an event that never arrives, so they stay unmatched.
    event_id = F.when(F.col("change_id") % 2 == 0, F.col("event_id")).otherwise(
        F.md5("event_id")
    )
    corrections.match_corrections(
        stream, stream.withColumn("event_id", event_id), warehouse
    )


@pytest.mark.parametrize(
    "job",
    [
        totals.track_net_positions,
        monitors.alert_on_suspicious_events,
        _run_match_corrections,
        _run_merge_changes,
    ],
)
def test_batch_shuffle_size_does_not_scale_with_history(
    spark, as_if_large, tmp_path, job
):
    fill = {
        "side": "BUY",
        "filled_quantity": 1,
        "instrument_isin": "X",
        "flag_suspicious": True,
    }
    template = make_table(
        spark, "trading_events", [fill], committed_at=_timestamp_at(0)
    )

    def run_batch(warehouse: Warehouse, first_id: int, last_id: int) -> None:
        change_id = F.col("change_id")
        hashed_id = F.md5(F.abs("change_id").cast("string"))
        timestamp = F.timestamp_seconds(F.abs(change_id) % 500 * 7_200)
        change_ids = F.explode(
            F.sequence(F.lit(first_id).cast("bigint"), F.lit(last_id))
        )
        batch = template.withColumn("change_id", change_ids).withColumns(
            {
                "event_id": hashed_id,
                "participant_id": hashed_id,
                "timestamp_utc": timestamp,
            }
            | {"changed_at": timestamp, "change_op": F.lit("UPSERT")}
        )
        batch.write.parquet(f"{warehouse.location}/source", mode="append")
        job(
            spark.readStream.schema(batch.schema).parquet(
                f"{warehouse.location}/source"
            ),
            warehouse,
        )

    def measure_shuffle_bytes(history_size: int) -> int:
        warehouse = Warehouse(spark, str(tmp_path / str(history_size)))
        run_batch(warehouse, 1, history_size)
        stages = collect_stage_metrics(spark, lambda: run_batch(warehouse, -500, -1))
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert 0 < measure_shuffle_bytes(20_000) < 1.2 * measure_shuffle_bytes(2_000)
