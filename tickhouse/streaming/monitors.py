"""Event-time monitoring of the trading stream.

Late rows always update the stored results. To bound window and session state at the cost of
dropping very late rows, pass a stream with a watermark on ``timestamp_utc``.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.dates import epoch_micros, from_epoch_micros, duration_micros
from tickhouse.operators.skew import build_key_prefilter
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.runner import advance_state, for_each_batch


def monitor_venues(
    events: DataFrame,
    warehouse: Warehouse,
    length: dt.timedelta = dt.timedelta(minutes=5),
) -> DataFrame:
    """Update and return activity and latency metrics per venue and tumbling window of ``length``."""
    windowed_df = events.groupBy(_event_time_window(length), "venue").agg(
        *_activity_aggregates(),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return _upsert_window_aggregates(
        windowed_df, warehouse, "venue_windows", ["window_start", "venue"]
    )


def track_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    gap: dt.timedelta = dt.timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each participant's events, ending a session when inactivity exceeds ``gap``.

    Events are pre-aggregated per participant into slots (tumbling windows) of length ``gap``. Events
    in one slot always share a session, so sessions are built by merging slots. Unlike
    ``session_window``, this avoids shuffling a high-volume participant's events to one task, and a
    late event can merge two sessions by updating a single row.
    """
    slots_df = (
        events.filter(F.col("participant_id").isNotNull())
        .groupBy(_event_time_window(gap), "participant_id")
        .agg(
            F.min("timestamp_utc").alias("first_at"),
            F.max("timestamp_utc").alias("last_at"),
            *_activity_aggregates(),
        )
    )
    stored_df = _upsert_window_aggregates(
        slots_df, warehouse, "activity_slots", ["window_start", "participant_id"]
    )
    return merge_slots_into_sessions(stored_df, gap)


def merge_slots_into_sessions(slots_df: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge the slots stored by :func:`track_sessions` into sessions.

    The number of slots per participant is bounded by elapsed time, which limits skew.
    """
    window_spec = Window.partitionBy("participant_id").orderBy("first_at")
    idle_micros = epoch_micros("first_at") - epoch_micros(
        F.lag("last_at").over(window_spec)
    )
    return (
        slots_df.withColumn("after_pause", idle_micros > duration_micros(gap))
        .withColumn("session_no", F.count_if("after_pause").over(window_spec))
        .groupBy("participant_id", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "flagged_count", "total_quantity")
            ),
        )
        .drop("session_no")
    )


def alert_on_suspicious_events(
    events: DataFrame,
    warehouse: Warehouse,
    min_events: int = 3,
    length: dt.timedelta = dt.timedelta(hours=1),
    slide: dt.timedelta = dt.timedelta(minutes=15),
) -> DataFrame:
    """Upsert an alert per participant and sliding window with at least ``min_events`` flagged events.

    Streaming aggregations do not support exact distinct counts, so flagged events are stored and
    each batch recomputes the windows it affects.
    """
    flagged_table = warehouse.stored("flagged_events")
    alerts_table = warehouse.stored("suspicious_alerts")
    flagged_df = events.filter("flag_suspicious").select(
        "participant_id", "event_id", "timestamp_utc"
    )
    flagged_df = flagged_df.dropna()

    def compute_updated_alerts(candidates_df: DataFrame) -> DataFrame:
        windowed_df = candidates_df.groupBy(
            _event_time_window(length, slide), "participant_id"
        ).agg(
            F.count_distinct("event_id").alias("flagged_events"),
            F.min("timestamp_utc").alias("first_flagged_at"),
            F.max("timestamp_utc").alias("last_flagged_at"),
            F.bool_or("is_new").alias("touched"),
        )
        alerts_df = windowed_df.filter(
            F.col("touched") & (F.col("flagged_events") >= min_events)
        )
        return _extract_window_start(alerts_df.drop("touched"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_table.append(batch_df.distinct(), batch_id)
        candidates_df = flagged_table.appended_by(batch_id).withColumn(
            "is_new", F.lit(True)
        )
        if batch_id:
            nearby_df = _filter_nearby_events(
                flagged_table.read(batch_id - 1), candidates_df, length
            )
            candidates_df = candidates_df.unionByName(
                nearby_df, allowMissingColumns=True
            )
        alerts_table.upsert(
            compute_updated_alerts(candidates_df),
            ["window_start", "participant_id"],
            batch_id,
        )

    for_each_batch(flagged_df, warehouse.checkpoint("suspicious_alerts"), process_batch)
    return alerts_table.read_or_empty(
        compute_updated_alerts(flagged_df.withColumn("is_new", F.lit(True))).schema
    )


def _event_time_window(
    length: dt.timedelta, slide: dt.timedelta | None = None
) -> Column:
    """Build a UTC-aligned event-time window. Rows with a null timestamp are excluded."""
    intervals = (
        f"{duration_micros(duration)} microseconds"
        for duration in (length, slide or length)
    )
    return F.window("timestamp_utc", *intervals)


def _activity_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count_if("flag_suspicious").alias("flagged_count"),
        F.sum("quantity").alias("total_quantity"),
    ]


def _extract_window_start(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def _upsert_window_aggregates(
    windowed_df: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the rows of a streaming aggregation that change in each batch."""
    stream_df = _extract_window_start(windowed_df)
    table = warehouse.stored(name)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.is_replay(batch_id):
            advance_state(batch_df)
        table.upsert(batch_df, keys, batch_id)

    for_each_batch(
        stream_df, warehouse.checkpoint(name), upsert_batch, output_mode="update"
    )
    return table.read_or_empty(stream_df.schema)


def _filter_nearby_events(
    stored_df: DataFrame, batch_df: DataFrame, margin: dt.timedelta
) -> DataFrame:
    """Return a superset of the stored rows within ``margin`` of a batch row for the same participant.

    Filtering on the batch's time range enables file skipping. Rows are then filtered by participant
    and time slot, so a single very late row pulls in only its own and adjacent slots.
    """
    event_micros = epoch_micros("timestamp_utc")
    time_range = batch_df.agg(F.min(event_micros), F.max(event_micros)).first()
    min_ts, max_ts = (
        from_epoch_micros(F.lit(bound).cast("bigint")) for bound in time_range
    )
    slot = F.floor(event_micros / duration_micros(margin))
    affected_slots = batch_df.withColumn(
        "slot", F.explode(F.sequence(slot - 1, slot + 1))
    )
    return (
        stored_df.filter(
            F.col("timestamp_utc").between(
                min_ts - F.lit(margin), max_ts + F.lit(margin)
            )
        )
        .withColumn("slot", slot)
        .filter(build_key_prefilter(affected_slots, "participant_id", "slot"))
        .drop("slot")
    )
