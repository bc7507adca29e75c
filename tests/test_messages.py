"""Validating and ingesting JSON messages."""

import json

import pytest

from tests.helpers import make_table, rows
from tickhouse.operators.messages import build_ingest_receipts, ingest_json_records
from tickhouse.plans import message_ingest
from tickhouse.queries import messages as queries
from tickhouse.schemas import DEVICE_READING_SCHEMA, EVENT_SCHEMA
from tickhouse.sources.tables import read_table


def _matches_type(value, type_name: str) -> bool:
    bits = {"int": 31, "bigint": 63, "timestamp": 63}.get(type_name)
    if value is None:
        return True
    if bits:
        return type(value) is int and -(2**bits) <= value < 2**bits
    return (
        type(value)
        in {"string": [str], "boolean": [bool], "double": [int, float]}[type_name]
    )


def _expected_object_count(channel: str, payload: str | None) -> int | None:
    """Count a message's objects using Python's JSON parser, or return None if it is invalid."""
    try:
        value = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    objects, schema = (
        ([value], EVENT_SCHEMA)
        if channel == "record"
        else (value, DEVICE_READING_SCHEMA)
    )
    if channel not in ("record", "batch") or not isinstance(objects, list):
        return None
    is_valid = all(
        isinstance(item, dict)
        and _matches_type(item.get(field.name), field.dataType.simpleString())
        for item in objects
        for field in schema
    )
    return len(objects) if is_valid else None


def _assert_receipts_match(receipts, messages):
    message_rows = rows(messages, "message_offset", "channel", "payload")
    for (offset, channel, payload), receipt in zip(
        message_rows, rows(receipts), strict=True
    ):
        count = _expected_object_count(channel, payload)
        expected = (
            (offset, "error", 0, True)
            if count is None
            else (offset, "ack", count, False)
        )
        assert (*receipt[:3], bool(receipt[3])) == expected, payload


def test_receipts_match_reference_validator(spark, data_dir):
    messages = read_table(spark, data_dir, "ingest_messages")
    _assert_receipts_match(queries.ingest_receipts(spark, data_dir), messages)


def test_json_syntax_and_numeric_range_edge_cases(spark):
    # Synthetic boundary cases and deliberately malformed payloads.
    limits = [
        -(2**63) - 1,
        -(2**63),
        -(2**31) - 1,
        -(2**31),
        2**31 - 1,
        2**63 - 1,
        2**63,
        10**45,
    ]
    values = [
        *map(str, limits),
        "NaN",
        "Infinity",
        "01",
        "+1",
        "1.",
        "1e2",
        "1.0",
        "-0",
        '"a\tb"',
    ]
    payloads = [
        f'{{"{name}": {v}}}'
        for name in ("temp", "humidity", "fill_price")
        for v in values
    ]
    payloads += [
        '{"temp": 1,}',
        "{temp: 1}",
        "{} // note",
        '{}, 0], ["',
        '{"x": {"temp": "warm"}}',
    ]
    records = [
        {"message_offset": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    messages = make_table(spark, "ingest_messages", records, channel="record")
    _assert_receipts_match(build_ingest_receipts(messages), messages)


@pytest.fixture
def send(feed):
    """Return a function that appends messages with sequential offsets and returns the stream."""
    offsets = iter(range(100))
    append_messages = feed("ingest_messages")
    return lambda channel, *payloads: append_messages(
        *(
            {"message_offset": next(offsets), "channel": channel, "payload": p}
            for p in payloads
        )
    )


def test_event_ingest_processes_only_new_messages(warehouse, send):
    message_ingest.ingest_events(
        send("record", '{"event_id": "a"}', "[]"), warehouse.location
    )
    for payloads in (['{"event_id": "a"}', '{"quantity": "many"}'], []):
        processed = message_ingest.ingest_events(
            send("record", *payloads), warehouse.location
        )
        assert rows(processed, "message_offset", "event_id") == [(0, "a"), (2, "a")]

    assert rows(
        message_ingest.read_rejected_messages(warehouse, message_ingest.EVENTS)
    ) == [
        (1, "not one valid JSON object"),
        (3, "quantity does not fit int"),
    ]
    recent_changes = message_ingest.read_processed_event_feed(
        warehouse, since_version=1
    )
    assert rows(recent_changes, "message_offset", "_change_type") == [(2, "insert")]


def test_invalid_reading_rejects_entire_message(warehouse, send):
    stream = send("batch", '[{"temp": 1}, {}]', "[]", '[{"temp": 2}, {"temp": "warm"}]')
    readings = message_ingest.ingest_device_readings(stream, warehouse)
    assert rows(readings, "message_offset", "element_no", "temp") == [
        (0, 1, 1),
        (0, 2, None),
    ]
    rejected = message_ingest.read_rejected_messages(
        warehouse, message_ingest.DEVICE_READINGS
    )
    assert rows(rejected) == [(2, "element 2: temp does not fit int")]
