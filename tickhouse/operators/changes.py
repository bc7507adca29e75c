"""Change data capture (CDC): apply event corrections and build change feeds.

A change sets all of an event's values (``UPSERT``) or removes the event (``DELETE``). Changes
are applied in order of ``changed_at``, then ``change_id``, regardless of arrival order. A
``snapshot`` has one row per event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.columns import null_safe_join_condition
from tickhouse.functions.dates import utc_date
from tickhouse.operators.ranking import top_n_per_group, with_previous_value
from tickhouse.session import materialize

UPSERT, DELETE = "UPSERT", "DELETE"
EVENT_VALUE_COLUMNS = ("order_status", "filled_quantity", "fill_price")
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Drop changes with an unknown operation."""
    return changes.filter(F.col("change_op").isin(UPSERT, DELETE))


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid change for each combination of ``event_id`` and ``extra_keys``."""
    newest_first = [F.desc(name) for name in CHANGE_ORDER_COLUMNS]
    ranked = top_n_per_group(
        filter_valid_changes(changes),
        ["event_id", *extra_keys],
        newest_first,
        1,
        "_rank",
    )
    return ranked.drop("_rank")


def filter_affected_events(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the snapshot rows whose ``event_id`` appears in ``changes``."""
    return snapshot.join(changes.select("event_id").distinct(), "event_id", "left_semi")


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``snapshot`` and return the resulting event ids and values."""
    latest_changes = get_latest_changes(changes).select(
        "event_id", "change_op", _state_after().alias("new")
    )
    return (
        _select_event_states(snapshot, "old")
        .join(latest_changes, "event_id", "full")
        .filter(~F.col("change_op").eqNullSafe(DELETE))
        .select("event_id", F.coalesce("new", "old").alias("state"))
        .select("event_id", "state.*")
    )


def compute_change_feed(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff ``before`` and ``after`` into inserts, deletes and update pre- and post-images.

    ``keys`` must be unique in both. Null equals null and NaN equals NaN, in keys and in values.
    """
    values = F.struct(*(name for name in before.columns if name not in keys))
    old = before.select(*keys, values.alias("_values")).alias("old")
    new = after.select(*keys, values.alias("_values")).alias("new")
    coalesced_keys = [F.coalesce(f"old.{key}", f"new.{key}").alias(key) for key in keys]
    return (
        old.join(new, null_safe_join_condition("old", "new", keys), "full")
        .select(
            *coalesced_keys, _row_images(F.col("old._values"), F.col("new._values"))
        )
        .select(*keys, "_change_type", "image.*")
    )


def build_change_log(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the row images for each individual change, skipping no-op changes."""
    change_states = filter_valid_changes(changes).select(
        "event_id", *CHANGE_ORDER_COLUMNS, _state_after().alias("state")
    )
    # Snapshot rows get a null changed_at, so they sort before the event's changes.
    initial_states = _select_event_states(
        filter_affected_events(changes, snapshot), "state"
    )
    history = change_states.unionByName(
        initial_states, allowMissingColumns=True
    ).select("event_id", *CHANGE_ORDER_COLUMNS, F.struct("state").alias("after"))
    return (
        with_previous_value(
            history, "event_id", CHANGE_ORDER_COLUMNS, "after", "before"
        )
        .filter(F.col("change_id").isNotNull())
        .select("*", _row_images(F.col("before.state"), F.col("after.state")))
        .select("change_id", "event_id", "changed_at", "_change_type", "image.*")
    )


def daily_status_totals(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return event count and filled quantity per status at the end of each UTC day with changes.

    Totals are running sums of daily deltas, which avoids rebuilding the snapshot for each day.
    """
    deltas = materialize(_compute_daily_deltas(snapshot, changes), "status-differences")
    # The collected set and each window partition have at most one entry per day, so they stay small.
    all_days = deltas.agg(F.collect_set("day")).scalar()
    status_window = Window.partitionBy("order_status").orderBy("day")
    periods = deltas.select(
        "order_status",
        "day",
        F.lead("day").over(status_window).alias("next_day"),
        F.sum("events").over(status_window).alias("event_count"),
        F.sum("filled").over(status_window).alias("total_filled_quantity"),
    )

    def in_period(date: Column) -> Column:
        has_started = F.col("day").isNull() | (date >= F.col("day"))
        return has_started & (F.col("next_day").isNull() | (date < F.col("next_day")))

    return (
        periods.filter(F.col("event_count") > 0)
        .withColumn("all_days", all_days)
        .select(
            F.explode(F.filter("all_days", in_period)).alias("change_date"),
            "order_status",
            "event_count",
            "total_filled_quantity",
        )
    )


def _compute_daily_deltas(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the net change per status and ``day``. A null day holds the snapshot baseline."""
    end_of_day_changes = get_latest_changes(
        changes.withColumn("day", utc_date("changed_at")), "day"
    )
    event_window = Window.partitionBy("event_id").orderBy("day")
    change_periods = end_of_day_changes.select(
        _state_after().alias("state"),
        "day",
        F.lead("day").over(event_window).alias("until"),
    )
    # Join and aggregate within the snapshot's existing partitions to avoid reshuffling it.
    first_changes = (
        filter_valid_changes(changes)
        .groupBy("event_id")
        .agg(F.min("changed_at").alias("at"))
    )
    initial_states = _select_event_states(snapshot, "state").join(
        first_changes, "event_id", "left"
    )
    periods = change_periods.unionByName(
        initial_states.select("state", utc_date("at").alias("until")),
        allowMissingColumns=True,
    )

    totals = periods.groupBy("day", "until", "state.order_status").agg(
        F.count("state").alias("events"), F.sum("state.filled_quantity").alias("filled")
    )
    signed_boundaries = F.stack(F.lit(2), "day", F.lit(1), "until", F.lit(-1)).alias(
        "day", "sign"
    )
    return (
        totals.select("order_status", "events", "filled", signed_boundaries)
        .filter((F.col("sign") > 0) | F.isnotnull("day"))
        .groupBy("day", "order_status")
        .agg(
            *(
                F.sum(F.col("sign") * F.zeroifnull(c)).alias(c)
                for c in ("events", "filled")
            )
        )
    )


def _select_event_states(snapshot: DataFrame, state_column: str) -> DataFrame:
    return snapshot.select(
        "event_id", F.struct(*EVENT_VALUE_COLUMNS).alias(state_column)
    )


def _state_after() -> Column:
    """Return a struct of the event's values after a change, or null for a delete."""
    return F.when(F.col("change_op") == UPSERT, F.struct(*EVENT_VALUE_COLUMNS))


def _row_images(old: Column, new: Column) -> Column:
    """Generate ``_change_type`` and ``image`` rows for a change from ``old`` to ``new`` values."""

    def build_image(change_type: str, values: Column) -> Column:
        return F.struct(F.lit(change_type).alias("_change_type"), values.alias("image"))

    images = (
        F.when(old.isNull(), F.array(build_image("insert", new)))
        .when(new.isNull(), F.array(build_image("delete", old)))
        .otherwise(
            F.array(
                build_image("update_preimage", old),
                build_image("update_postimage", new),
            )
        )
    )
    return F.inline(F.when(~old.eqNullSafe(new), images))
