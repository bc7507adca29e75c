"""Queries over the JSON messages that the ingest service received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickhouse.operators import messages
from tickhouse.plans import message_ingest
from tickhouse.schemas import DEVICE_READING_SCHEMA, EVENT_SCHEMA
from tickhouse.session import new_scratch_path
from tickhouse.sizing import repartition_small_input
from tickhouse.sources.tables import read_table, stream_table
from tickhouse.sources.warehouse import Warehouse
from tickhouse.streaming.replay import replay

# Maps each Spark type to its compatible JSON types and a SQL cast template.
_SQL_TYPES = {
    "string": ("'VARCHAR'", "{}"),
    "boolean": ("'BOOLEAN'", "try_cast({} AS BOOLEAN)"),
    "int": ("'BIGINT', 'UBIGINT'", "try_cast({} AS INTEGER)"),
    "bigint": ("'BIGINT', 'UBIGINT'", "try_cast({} AS BIGINT)"),
    "timestamp": ("'BIGINT', 'UBIGINT'", "make_timestamptz(try_cast({} AS BIGINT))"),
    "double": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "try_cast({} AS DOUBLE)"),
}


def _build_decode_sql(schema: StructType) -> str:
    """Build a select list that parses JSON ``item`` into typed fields and a ``fits`` validity flag."""
    select_exprs = []
    checks = ["json_type(item) = 'OBJECT'"]
    for field in schema:
        json_types, cast_template = _SQL_TYPES[field.dataType.simpleString()]
        value = cast_template.format(f"json_extract_string(item, '$.{field.name}')")
        json_type = f"coalesce(json_type(item, '$.{field.name}'), 'NULL')"
        select_exprs.append(f'{value} AS "{field.name}"')
        checks.append(
            f"({json_type} = 'NULL' OR {json_type} IN ({json_types}) AND {value} IS NOT NULL)"
        )
    return f"{', '.join(select_exprs)}, coalesce({' AND '.join(checks)}, false) AS fits"


_PARSED = "(SELECT *, try_cast(payload AS JSON) AS item FROM ingest_messages)"
_RECORDS = f"""(
    SELECT message_offset, {_build_decode_sql(EVENT_SCHEMA)} FROM {_PARSED} WHERE channel = 'record')"""
_ELEMENTS = f"""(
    SELECT message_offset, element_no, {_build_decode_sql(DEVICE_READING_SCHEMA)}
    FROM (
        SELECT message_offset, unnest(items) AS item,
               generate_subscripts(items, 1)::INTEGER AS element_no
        FROM (SELECT *, json_extract(item, '$[*]') AS items FROM {_PARSED})
        WHERE channel = 'batch'))"""


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_messages = read_table(spark, data_dir, "ingest_messages")
    return messages.filter_by_channel(raw_messages, messages.RECORD_CHANNEL)


def json_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid event records into typed rows without writing any tables."""
    return messages.ingest_json_records(
        repartition_small_input(_read_records(spark, data_dir))
    ).accepted


JSON_RECORD_INGEST_SQL = f"SELECT * EXCLUDE (fits) FROM {_RECORDS} WHERE fits"


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records through the event job in two runs and return the processed table."""
    location = new_scratch_path(spark, "warehouse")
    for stream in replay(_read_records(spark, data_dir), "message_offset"):
        processed = message_ingest.ingest_events(stream, location)
    return processed


EVENT_INGEST_JOB_SQL = JSON_RECORD_INGEST_SQL


def device_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON array payloads into the device readings table and return it."""
    raw_messages = stream_table(spark, data_dir, "ingest_messages")
    return message_ingest.ingest_device_readings(
        raw_messages, Warehouse.in_scratch(spark)
    )


DEVICE_BATCH_INGEST_SQL = f"""
SELECT * EXCLUDE (fits) FROM {_ELEMENTS} QUALIFY bool_and(fits) OVER (PARTITION BY message_offset)
"""


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an acknowledgement or an error for each message."""
    return messages.build_ingest_receipts(
        repartition_small_input(read_table(spark, data_dir, "ingest_messages"))
    )
