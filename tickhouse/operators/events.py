"""Trading events: deduplication and metrics derived from fills."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.dates import epoch_micros, duration_micros, utc_date
from tickhouse.functions.numbers import PRICE_PATTERN, is_finite_positive, parse_price
from tickhouse.operators.quality import DROP, Rule
from tickhouse.operators.ranking import top_n_per_group

BUY, SELL = "BUY", "SELL"
BASIS_POINTS = 10_000
POSITION_KEYS = ("participant_id", "instrument_isin")
# Candidate watermark delays, from one minute to one week.
LATENESS_THRESHOLDS = tuple(
    dt.timedelta(minutes=minutes) for minutes in (1, 10, 60, 360, 1_440, 10_080)
)

EVENT_RULES = (
    Rule("has_timestamp", "timestamp_utc IS NOT NULL", DROP),
    Rule("positive_quantity", "quantity > 0", DROP),
    Rule("fill_within_quantity", "filled_quantity BETWEEN 0 AND quantity", DROP),
    Rule("numeric_price", f"price RLIKE r'{PRICE_PATTERN}'", DROP),
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest committed record.

    Each input partition emits one row per event, so duplicates within it are never shuffled.
    """
    return top_n_per_group(events, ["event_id"], ["committed_at"], 1, "_delivery").drop(
        "_delivery"
    )


def instrument_daily_bars(events: DataFrame) -> DataFrame:
    """Aggregate fills into OHLCV bars per instrument and UTC day.

    ``events`` must be deduplicated. Fills with the same timestamp are ordered by ``event_id``.
    """
    price = F.col("fill_price")
    filled = F.col("filled_quantity")
    fills = events.filter(
        F.col("instrument_isin").isNotNull()
        & F.col("timestamp_utc").isNotNull()
        & (filled > 0)
        & is_finite_positive(price)
    )
    sort_key = F.struct("timestamp_utc", "event_id")
    return fills.groupBy(
        "instrument_isin", utc_date("timestamp_utc").alias("trade_date")
    ).agg(
        F.min_by(price, sort_key).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, sort_key).alias("close_price"),
        F.count("*").alias("fill_count"),
        F.sum(filled).alias("filled_volume"),
        (F.sum(price * filled) / F.sum(filled)).alias("average_price"),
    )


def venue_fill_quality(events: DataFrame) -> DataFrame:
    """Compute fill rate, cancellations, slippage and latency per venue and order type.

    ``events`` must be deduplicated. Slippage is positive when a fill is worse than its quote.
    """
    quantity = F.col("quantity")
    filled = F.col("filled_quantity")
    side = F.col("side")
    has_valid_quantities = (quantity > 0) & filled.isNotNull()
    fill_rate = F.sum(F.when(has_valid_quantities, filled)) / F.sum(
        F.when(has_valid_quantities, quantity)
    )
    quote = F.col("quote")
    has_quote_and_fill = (quote > 0) & (filled > 0) & is_finite_positive("fill_price")
    direction = F.when(side == BUY, 1).when(side == SELL, -1)
    slippage = F.when(
        has_quote_and_fill,
        direction * BASIS_POINTS * (F.try_divide("fill_price", quote) - 1),
    )
    return (
        events.withColumn("quote", parse_price("price", "double"))
        .groupBy("venue", "order_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("order_status") == "CANCELLED").alias("cancelled_count"),
            fill_rate.alias("fill_rate"),
            F.avg(slippage).alias("avg_slippage_bps"),
            F.avg("latency_ms").alias("avg_latency_ms"),
        )
    )


def event_lateness(
    events: DataFrame, delays: Sequence[dt.timedelta] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count timestamped rows per venue whose commit lag exceeds each of ``delays``.

    A watermark bounds streaming state by dropping late rows. This estimates the loss at each delay.
    """
    event_micros = epoch_micros("timestamp_utc")
    commit_micros = epoch_micros("committed_at")
    late_counts = [
        F.struct(
            F.lit(int(delay.total_seconds())).cast("bigint").alias("delay_seconds"),
            F.count_if(event_micros < commit_micros - duration_micros(delay)).alias(
                "late_rows"
            ),
        )
        for delay in delays
    ]
    return (
        events.filter(F.col("timestamp_utc").isNotNull())
        .groupBy("venue")
        .agg(
            F.count("*").alias("dated_rows"), F.array(*late_counts).alias("late_counts")
        )
        .select("venue", "dated_rows", F.inline("late_counts"))
        .withColumn("late_share", F.col("late_rows") / F.col("dated_rows"))
    )


def net_positions(events: DataFrame) -> DataFrame:
    """Compute net positions per participant and instrument. ``events`` must be deduplicated."""
    side = F.col("side")
    filled = F.col("filled_quantity")
    bought = F.sum(F.when(side == BUY, filled).otherwise(0))
    sold = F.sum(F.when(side == SELL, filled).otherwise(0))
    return (
        events.dropna(subset=POSITION_KEYS)
        .filter(side.isin(BUY, SELL) & (filled > 0))
        .groupBy(*POSITION_KEYS)
        .agg(
            bought.alias("bought_quantity"),
            sold.alias("sold_quantity"),
            (bought - sold).alias("net_quantity"),
            F.max("timestamp_utc").alias("last_fill_at"),
        )
    )
