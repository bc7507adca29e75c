"""Queries that train and apply machine learning models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickhouse.functions.dates import utc_midnight
from tickhouse.operators import classifiers, forecast, segments
from tickhouse.operators.events import deduplicate_events
from tickhouse.sources.tables import read_table


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by purchase frequency and spend."""
    return segments.customer_segments(read_table(spark, data_dir, "sales_transactions"))


def suspicious_event_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a suspicious-event classifier on events before 23 February 2026 and score later ones."""
    events = deduplicate_events(read_table(spark, data_dir, "trading_events"))
    return classifiers.score_suspicious_events(
        events, utc_midnight(dt.date(2026, 2, 23))
    )


def regulation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's regulation, so unlabelled documents appear in filtered searches."""
    return classifiers.classify_regulations(
        read_table(spark, data_dir, "compliance_docs")
    )


def product_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's daily quantity for the two weeks from 15 February 2026."""
    transactions = read_table(spark, data_dir, "sales_transactions")
    return forecast.product_sales_forecast(transactions, first_day=dt.date(2026, 2, 15))
