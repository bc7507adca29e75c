"""Explicit schemas for the input tables and ingested records."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(*base: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return _build_schema(**dict.fromkeys(schema.names, STRING))


PRODUCT_COLUMNS = (
    "product_code",
    "product_name",
    "category",
    "sub_category",
    "product_group",
)

STATISTICS_MEASURES = (
    "traded_contracts",
    "traded_contracts_flexible",
    "traded_contracts_month",
    "traded_contracts_flexible_month",
    "traded_contracts_year",
    "traded_contracts_flexible_year",
    "traded_contracts_avg_month",
    "traded_contracts_avg_year",
    "pc_ratio",
    "open_interest_prev_day",
    "volume_eur",
    "volume_eur_month",
    "volume_eur_year",
    "open_interest_eur_prev_day",
)

STATISTICS_SCHEMA = _build_schema(
    report_date=DATE,
    **dict.fromkeys(PRODUCT_COLUMNS, STRING),
    **dict.fromkeys(STATISTICS_MEASURES, DOUBLE),
)

TRADE_SCHEMA = _build_schema(
    product_id=STRING, product_name=STRING, traded_contracts=LONG, volume_eur=LONG
)

EVENT_SCHEMA = _build_schema(
    event_id=STRING,
    timestamp_utc=TIMESTAMP,
    instrument_isin=STRING,
    instrument_name=STRING,
    venue=STRING,
    order_type=STRING,
    side=STRING,
    quantity=INT,
    price=STRING,
    order_status=STRING,
    filled_quantity=INT,
    fill_price=DOUBLE,
    participant_id=STRING,
    latency_ms=INT,
    flag_suspicious=BooleanType(),
    temp=INT,
    humidity=LONG,
)

DEVICE_READING_SCHEMA = _build_schema(device_name=STRING, temp=INT, humidity=LONG)

TABLE_SCHEMAS = {
    "trading_events": _build_schema(*EVENT_SCHEMA, committed_at=TIMESTAMP),
    "event_changes": _build_schema(
        change_id=LONG,
        event_id=STRING,
        changed_at=TIMESTAMP,
        change_op=STRING,
        order_status=STRING,
        filled_quantity=INT,
        fill_price=DOUBLE,
    ),
    "ingest_messages": _build_schema(
        message_offset=LONG, received_at=TIMESTAMP, channel=STRING, payload=STRING
    ),
    "daily_stats": _build_schema(
        *STATISTICS_SCHEMA, source_file=STRING, landed_at=TIMESTAMP
    ),
    "report_rows": _build_schema(
        workbook=STRING,
        sheet_name=STRING,
        row_no=INT,
        report_date=DATE,
        cells=ArrayType(STRING),
    ),
    "trade_files": _build_schema(
        file_name=STRING, landed_at=TIMESTAMP, file_text=STRING
    ),
    "sales_customers": _build_schema(
        customer_id=LONG,
        customer_name=STRING,
        city=STRING,
        state=STRING,
        country=STRING,
        sales_region=STRING,
    ),
    "sales_transactions": _build_schema(
        transaction_id=LONG,
        customer_id=LONG,
        date_time=TIMESTAMP,
        product=STRING,
        payment_method=STRING,
        quantity=LONG,
        total_price=DecimalType(18, 2),
    ),
    "customer_orders": _build_schema(
        order_id=LONG,
        customer_id=LONG,
        order_date=DATE,
        order_amount=DecimalType(18, 4),
        status=STRING,
    ),
    "ticker_prices": _build_schema(
        ticker=STRING, price_date=DATE, close_price=DOUBLE, loaded_at=TIMESTAMP
    ),
    "compliance_docs": _build_schema(
        doc_id=LONG, regulation=STRING, title=STRING, doc_text=STRING
    ),
    "tool_calls": _build_schema(
        call_id=LONG,
        called_at=TIMESTAMP,
        tool_name=STRING,
        ticker=STRING,
        period_days=INT,
        confidence_level=DOUBLE,
        query_text=STRING,
        regulation=STRING,
    ),
    "search_log": _build_schema(
        call_id=LONG, called_at=TIMESTAMP, query_text=STRING, regulation=STRING
    ),
}
