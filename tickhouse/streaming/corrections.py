"""Join the corrections stream to the events stream."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.dates import epoch_micros, duration_micros
from tickhouse.operators.skew import build_key_prefilter, salted_join
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.runner import advance_state, for_each_batch

EVENT_INPUT_COLUMNS = ("event_id", "committed_at", "timestamp_utc", "participant_id")
CHANGE_INPUT_COLUMNS = ("event_id", "change_id", "changed_at", "change_op")


def match_corrections(
    events: DataFrame,
    changes: DataFrame,
    warehouse: Warehouse,
    max_delay: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Maintain a table of the changes made at most ``max_delay`` after their event's timestamp.

    Either side may arrive first, with no limit on lateness. The state store holds each event's
    first delivery and emits the state for the IDs in each batch. Unmatched changes are appended
    once to a pending table and joined when their event arrives. Spark's stream-stream join could
    neither select the first delivery nor spread a skewed event ID's changes across tasks.
    """
    # Holds the latest batch's input rows and the state of each event ID in it.
    lookup_table = warehouse.stored("correction_lookups")
    pending_table = warehouse.stored("early_changes")
    matches_table = warehouse.stored("quick_corrections")
    combined_df = events.select(*EVENT_INPUT_COLUMNS).unionByName(
        changes.select(*CHANGE_INPUT_COLUMNS), allowMissingColumns=True
    )
    state_df = combined_df.groupBy("event_id").agg(
        F.count("committed_at").alias("deliveries"),
        F.count("change_id").alias("changes"),
        F.min_by(F.struct("timestamp_utc", "participant_id"), "committed_at").alias(
            "event"
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if lookup_table.is_replay(batch_id):
            advance_state(batch_df)
        lookup_table.replace(batch_df.filter(~F.col("changes").eqNullSafe(0)), batch_id)
        batch_df = lookup_table.read(batch_id)
        new_changes = batch_df.filter(F.isnotnull("change_id")).select(
            *CHANGE_INPUT_COLUMNS
        )
        known_events = batch_df.filter("deliveries > 0").select(
            "event_id", "deliveries", "event.*"
        )
        pending_table.append(
            salted_join(new_changes, known_events, ["event_id"], "left_anti"), batch_id
        )

        matched_df = salted_join(new_changes, known_events, ["event_id"])
        if batch_id:
            batch_counts = batch_df.groupBy("event_id").agg(
                F.count("committed_at").alias("deliveries")
            )
            new_events = known_events.join(
                batch_counts, ["event_id", "deliveries"], "left_semi"
            )
            pending_changes = pending_table.read(
                batch_id - 1, where=build_key_prefilter(known_events, "event_id")
            )
            matched_df = matched_df.unionByName(
                salted_join(pending_changes, new_events, ["event_id"])
            )
        matches_table.append(
            _filter_corrections_by_delay(matched_df, max_delay), batch_id
        )

    stream_df = combined_df.select(*CHANGE_INPUT_COLUMNS, "committed_at").unionByName(
        state_df, allowMissingColumns=True
    )
    for_each_batch(
        stream_df,
        warehouse.checkpoint("quick_corrections"),
        process_batch,
        output_mode="update",
    )
    return matches_table.read_or_empty(
        _filter_corrections_by_delay(combined_df, max_delay).schema
    )


def _filter_corrections_by_delay(
    matched_df: DataFrame, max_delay: dt.timedelta
) -> DataFrame:
    delay = epoch_micros("changed_at") - epoch_micros("timestamp_utc")
    return matched_df.filter(delay.between(0, duration_micros(max_delay))).select(
        "change_id",
        "event_id",
        "participant_id",
        "change_op",
        delay.alias("delay_micros"),
    )
