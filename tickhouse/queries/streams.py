"""Queries that replay historical data through streaming jobs.

The data is replayed in two batches and the job stops after each, so the second run resumes from
the checkpointed progress and state of the first. Each query returns the job's final output table.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickhouse.functions.dates import utc_midnight
from tickhouse.queries.shared_sql import (
    DEDUPLICATED_EVENTS,
    IS_NUMERIC_PRICE,
    SALES_WITH_GEOGRAPHY,
    utc_day,
)
from tickhouse.sources.tables import read_table
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming import corrections, event_tables, monitors, totals
from tickhouse.streaming.replay import replay, replay_in_order

_ACTIVITY_INPUT_COLUMNS = (
    "committed_at",
    "timestamp_utc",
    "flag_suspicious",
    "quantity",
)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trading_events")


def _run_event_stream_job(
    job: Callable[[DataFrame, Warehouse], DataFrame], events: DataFrame
) -> DataFrame:
    warehouse = Warehouse.in_scratch(events.sparkSession)
    for stream in replay_in_order(events, "committed_at"):
        result = job(stream, warehouse)
    return result


def event_stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy events committed before 16 February 2026, then incrementally copy later appends."""
    warehouse = Warehouse.in_scratch(spark)
    events = _read_events(spark, data_dir)
    source_table = "trading_events"
    cutoff = utc_midnight(dt.date(2026, 2, 16))
    warehouse.create_typed_table(
        source_table, events.schema, "Order events as committed."
    )
    batches = replay(
        events, "committed_at", cutoff, folder=warehouse.path(source_table)
    )
    for run_no, _ in enumerate(batches, start=1):
        copied_events = event_tables.stream_table_copy(
            warehouse, source_table, "processed_events", run_no
        )
    return copied_events


EVENT_STREAM_COPY_SQL = """
SELECT *, if(committed_at < TIMESTAMPTZ '2026-02-16 00:00:00+00', 1, 2) AS run_no
FROM trading_events
"""


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by event ID, keeping the first record received."""
    return _run_event_stream_job(
        event_tables.deduplicate_events, _read_events(spark, data_dir)
    )


STREAM_EVENT_DEDUP_SQL = f"SELECT * FROM {DEDUPLICATED_EVENTS}"


def stream_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined events with the rules they violate and the values those rules check."""
    quarantined_events = _run_event_stream_job(
        event_tables.validate_events, _read_events(spark, data_dir)
    )
    return quarantined_events.select(
        "event_id",
        "committed_at",
        "quantity",
        "filled_quantity",
        "price",
        "broken_rules",
    )


STREAM_EVENT_VALIDATION_SQL = f"""
SELECT event_id, committed_at, quantity, filled_quantity, price,
       concat_ws(',', if(timestamp_utc IS NOT NULL, NULL, 'has_timestamp'),
                      if(quantity > 0, NULL, 'positive_quantity'),
                      if(filled_quantity BETWEEN 0 AND quantity, NULL, 'fill_within_quantity'),
                      if({IS_NUMERIC_PRICE}, NULL, 'numeric_price')) AS broken_rules
FROM trading_events WHERE broken_rules <> ''
"""


def stream_venue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event volume and latency per venue in five-minute tumbling windows."""
    events = _read_events(spark, data_dir).select(
        *_ACTIVITY_INPUT_COLUMNS, "venue", "latency_ms"
    )
    return _run_event_stream_job(monitors.monitor_venues, events)


STREAM_VENUE_WINDOWS_SQL = """
SELECT to_timestamp(floor(epoch(timestamp_utc) / 300) * 300) AS window_start, venue,
       count(*) AS row_count, count(*) FILTER (flag_suspicious) AS flagged_count,
       sum(quantity)::BIGINT AS total_quantity,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM trading_events WHERE timestamp_utc IS NOT NULL GROUP BY ALL
"""


def stream_suspicious_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on participants with three or more flagged events in a one-hour sliding window."""
    events = _read_events(spark, data_dir).select(
        "event_id", "committed_at", "timestamp_utc", "participant_id", "flag_suspicious"
    )
    return _run_event_stream_job(monitors.alert_on_suspicious_events, events)


STREAM_SUSPICIOUS_ALERTS_SQL = """
SELECT to_timestamp((floor(epoch(timestamp_utc) / 900) - quarters_back) * 900) AS window_start,
       participant_id, count(DISTINCT event_id) AS flagged_events,
       min(timestamp_utc) AS first_flagged_at, max(timestamp_utc) AS last_flagged_at
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM trading_events)
WHERE flag_suspicious AND participant_id IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY ALL HAVING flagged_events >= 3
"""


def stream_participant_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each participant's events into sessions, split by inactivity gaps over 30 minutes."""
    events = _read_events(spark, data_dir).select(
        *_ACTIVITY_INPUT_COLUMNS, "participant_id"
    )
    return _run_event_stream_job(monitors.track_sessions, events)


STREAM_PARTICIPANT_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, epoch_us(timestamp_utc) - epoch_us(lag(timestamp_utc) OVER (
        PARTITION BY participant_id ORDER BY timestamp_utc)) > 1800000000 AS after_pause
    FROM trading_events WHERE participant_id IS NOT NULL AND timestamp_utc IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY participant_id ORDER BY timestamp_utc) AS session_no
    FROM paused)
SELECT participant_id, min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end,
       count(*) AS row_count, count(*) FILTER (flag_suspicious) AS flagged_count,
       sum(quantity)::BIGINT AS total_quantity
FROM numbered GROUP BY participant_id, session_no
"""


def stream_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net position per participant and instrument."""
    events = _read_events(spark, data_dir).select(*totals.POSITION_INPUT_COLUMNS)
    return _run_event_stream_job(totals.track_net_positions, events)


STREAM_NET_POSITIONS_SQL = f"""
SELECT participant_id, instrument_isin,
       sum(if(side = 'BUY', filled_quantity, 0))::BIGINT AS bought_quantity,
       sum(if(side = 'SELL', filled_quantity, 0))::BIGINT AS sold_quantity,
       bought_quantity - sold_quantity AS net_quantity, max(timestamp_utc) AS last_fill_at
FROM {DEDUPLICATED_EVENTS}
WHERE participant_id IS NOT NULL AND instrument_isin IS NOT NULL
    AND side IN ('BUY', 'SELL') AND filled_quantity > 0
GROUP BY participant_id, instrument_isin
"""


def stream_event_correction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events to corrections made within one hour, using a stream-stream join."""
    warehouse = Warehouse.in_scratch(spark)
    events = _read_events(spark, data_dir).select(*corrections.EVENT_INPUT_COLUMNS)
    changes = read_table(spark, data_dir, "event_changes").select(
        *corrections.CHANGE_INPUT_COLUMNS
    )
    change_batches = replay(changes, "change_id")
    change_stream = None
    for event_stream in replay_in_order(events, "committed_at"):
        change_stream = next(change_batches, change_stream)
        matches = corrections.match_corrections(event_stream, change_stream, warehouse)
    return matches


STREAM_EVENT_CORRECTION_JOIN_SQL = f"""
SELECT change_id, event_id, participant_id, change_op,
       epoch_us(changed_at) - epoch_us(timestamp_utc) AS delay_micros
FROM event_changes JOIN {DEDUPLICATED_EVENTS} USING (event_id)
WHERE delay_micros BETWEEN 0 AND 3600000000
"""


def stream_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by customer country."""
    warehouse = Warehouse.in_scratch(spark)
    customers = read_table(spark, data_dir, "sales_customers")
    transactions = read_table(spark, data_dir, "sales_transactions").drop(
        "product", "payment_method"
    )
    for stream in replay(transactions, "transaction_id"):
        sales = totals.track_sales_by_country(stream, customers, warehouse)
    return sales


STREAM_SALES_BY_COUNTRY_SQL = f"""
SELECT {utc_day("date_time")} AS sale_day, country, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(total_price)::DECIMAL(28, 2) AS total_revenue
FROM {SALES_WITH_GEOGRAPHY} WHERE date_time IS NOT NULL GROUP BY ALL
"""
