"""Small edge-case input tables with nulls, ties, duplicates, boundary values and unusual text.

All data is synthetic, including the deliberately malformed payloads and files.
Values are sampled from short lists to force key collisions and sort ties.
"""

import csv
import datetime as dt
import io
import json
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import INF, NAN, at, day
from tickhouse.schemas import STATISTICS_MEASURES, TABLE_SCHEMAS

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "指数",
    "😀",
    "ｚ",
    'say "hi", ok',
    "two\nlines",
]
TEXTS += ["cr\r\nlf", "back\\slash", "#tag", "null", "NaN", "\ttab"]
PRICES = [
    None,
    "",
    "n/a",
    "12,5",
    " 12.5 ",
    "0",
    "-3.005",
    "10.004",
    "1e3",
    "7\n",
    "9" * 15,
]
PRICES += ["9" * 16, "5.", ".5", "-0.001", "20"]
STATUSES = [None, "NEW", "FILLED", "CANCELLED", "filled"]
FILL_PRICES = [None, NAN, INF, 0.0, -1.0, 10.0, 10.5, 20.25]
WORDS = [
    "audit",
    "Audit",
    "ledger",
    "cash",
    "prüfung",
    "PRÜFUNG",
    "監査",
    "x9",
    "the",
    "the",
]
SEPARATORS = [" ", " ", ", ", "\t", "\n", " 😀 ", "_", "-", " … "]
REGULATIONS = [None, "AML", "SOX", "aml", ""]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Generate every input table and write it to ``folder`` as Parquet."""
    for name, schema in TABLE_SCHEMAS.items():
        records = _TABLE_GENERATORS[name](Random(f"{name}{seed}"))
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")


def _random_records(random: Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: random.choice(pool) for name, pool in choices.items()}
        for _ in range(count)
    ]


def _with_sequential_ids(records: list[dict], key: str) -> list[dict]:
    return [record | {key: row_id} for row_id, record in enumerate(records, start=-3)]


def _with_duplicates(random: Random, records: list[dict], *key_cols: str) -> list[dict]:
    """Deduplicate on ``key_cols`` if given, then append exact duplicates of random records."""
    if key_cols:
        records = list(
            {tuple(record[c] for c in key_cols): record for record in records}.values()
        )
    return records + random.choices(records, k=len(records) // 8)


def _boundary_timestamps(start: str, *minutes: float) -> list[dt.datetime]:
    """Return timestamps at each minute offset from ``start`` and one microsecond either side."""
    return [
        at(start) + dt.timedelta(minutes=m, microseconds=us)
        for m in minutes
        for us in (-1, 0, 1)
    ]


def _daily_stats(random: Random) -> list[dict]:
    dates = [
        "2025-12-30",
        "2025-12-31",
        "2026-01-02",
        "2026-01-05",
        "2026-01-14",
        "2026-01-15",
    ]
    records = _random_records(
        random,
        700,
        report_date=[day(text) for text in [*dates, "2026-03-02"]],
        product_code=[
            None,
            "--",
            " --",
            "Product Settle Type",
            "",
            *(f"P{n}" for n in range(30)),
        ],
        product_name=TEXTS,
        category=[None, "Rates", "rates", ""],
        sub_category=[None, "Sum", "sum", "Futures", "Futures", "Options"],
        product_group=[None, "G1", "G2"],
        source_file=[
            "a.csv",
            "b 100%.csv",
            "_c+d.csv",
            "../e:f[1].csv",
            "g.txt",
            "h~.csv",
            "",
        ],
        landed_at=_boundary_timestamps("2026-01-15", -9000, -9000, 0),
        **dict.fromkeys(
            STATISTICS_MEASURES, [None, NAN, NAN, 0.0, -2.0, 0.5, 1.0, 3.0, 2.0**40]
        ),
    )
    for record in records[:60]:
        record.update(dict.fromkeys(STATISTICS_MEASURES, NAN), pc_ratio=1.5)
    for record in records[:20]:
        record[random.choice(STATISTICS_MEASURES)] = None
    for record in records[50:60]:
        record.update(
            report_date=None, source_file=random.choice(["a.csv", "footer.csv"])
        )
    return _with_duplicates(random, records)


def _report_rows(random: Random) -> list[dict]:
    labels = [
        None,
        "",
        "  ",
        "Sum",
        " Futures ",
        "Futures",
        "--",
        "Product Settle Type",
        "\tP",
    ]
    numbers = [
        None,
        "",
        " -- ",
        "n/a",
        "1,234",
        "1 200",
        "-5",
        "0",
        " 7.25 ",
        "NaN",
        "1e3",
        ",",
        "4\n",
    ]
    records = _random_records(
        random,
        300,
        workbook=["r_20260202.xls", "r_20260203.xlsx"],
        sheet_name=["Rates", "A & <B>"],
        report_date=[day("2026-02-02"), day("2026-02-03")],
    )
    for row_no, record in enumerate(records, start=1):
        cells = [*random.choices(labels, k=4), *random.choices(numbers, k=4), "note"]
        row_variants = [
            cells,
            cells,
            cells[:8],
            cells[:3],
            [],
            None,
            [" "] * 8 + ["only a note"],
        ]
        record.update(row_no=row_no, cells=random.choice(row_variants))
    return records


def _trade_files(random: Random) -> list[dict]:
    numbers = ["", "7", "-12", "007", "1,234", "--", "2.5", " 3", "9" * 15, "9" * 16]
    column_values = {
        "product_id": ["", "P1", "P2", "p1", " P1", "P3"],
        "product_name": TEXTS[1:],
        "traded_contracts": numbers,
        "volume_eur": numbers,
        "asset_class": ["", "", "Rates", "null", 'a "b"', "é\n"],
        "Asset_Class": ["other case"],
        "file_name": ["not the file"],
        "lots.of `x`": ["1", "", "9" * 18],
        "ratio": ["1", "-0.5"],
        "": [""],
    }
    file_texts = ["", "\n\r\n", "unused_column"]
    for _ in range(30):
        header = random.sample(list(column_values), random.randint(2, 8))
        line_end = random.choice(["\n", "\r\n"])
        buf = io.StringIO()
        quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buf, lineterminator=line_end, quoting=quoting)
        writer.writerows([[]] * random.randint(0, 1) + [header])
        for _ in range(random.randint(0, 12)):
            fields = [random.choice(column_values[name]) for name in header]
            writer.writerow(
                random.choice(
                    [fields] * 6 + [fields[:1], [*fields, "extra"], [], [" "]]
                )
            )
        file_texts.append(
            random.choice([buf.getvalue(), buf.getvalue().removesuffix(line_end)])
        )
    name_templates = ["f{}.csv"] * 6 + [
        "_f{}.csv",
        "d/f {}%41+.csv",
        "é:[{}].csv",
        "f{}.CSV",
        "f{}.csv.tmp",
    ]
    return [
        {
            "file_name": name_templates[i % len(name_templates)].format(i),
            "landed_at": random.choice(
                _boundary_timestamps("2026-01-10", 0, 600, 9000)
            ),
            "file_text": text,
        }
        for i, text in enumerate(file_texts)
    ]


def _trading_events(random: Random) -> list[dict]:
    records = _random_records(
        random,
        500,
        event_id=["", "E", *(f"e{n}" for n in range(300))],
        timestamp_utc=[
            None,
            *_boundary_timestamps("2026-02-22T23:00", 0, 5, 15, 45, 60, 90, 120, 400),
        ],
        instrument_isin=[None, "X1", "X2", "x1"],
        instrument_name=TEXTS,
        venue=[None, "V", "V ", ""],
        order_type=[None, "LIMIT", "MARKET"],
        side=[None, "BUY", "BUY", "SELL", "SELL", "buy"],
        quantity=[None, -1, 0, 5, 10, 2**31 - 1],
        price=PRICES,
        order_status=STATUSES,
        filled_quantity=[None, -1, 0, 5, 10, 2**31 - 1],
        fill_price=FILL_PRICES,
        participant_id=[None, "", *["M"] * 8, *(f"M{n}" for n in range(40))],
        latency_ms=[None, -1, 0, 3, 8, 2**31 - 1],
        flag_suspicious=[None, True, True, False],
        temp=[None],
        humidity=[None, -(2**63), 2**63 - 1],
        committed_at=_boundary_timestamps("2026-02-16", -5000, -1, 0, 1, 5000),
    )
    return _with_duplicates(random, records, "event_id", "committed_at")


def _event_changes(random: Random) -> list[dict]:
    records = _random_records(
        random,
        400,
        event_id=["e1"] * 30
        + [f"e{n}" for n in range(60)]
        + ["unknown", "also unknown"],
        changed_at=_boundary_timestamps("2026-02-22T23:00", 0, 60, 120, 3000, 9000),
        change_op=["UPSERT", "UPSERT", "UPSERT", "DELETE", "DELETE", "upsert", ""],
        order_status=STATUSES[:3],
        filled_quantity=[None, 5, -(2**31)],
        fill_price=[None, NAN, 10.0],
    )
    # A day whose only change is a no-op must still have totals.
    noop_delete = {
        "event_id": "never seen",
        "changed_at": at("2026-03-20"),
        "change_op": "DELETE",
    }
    return _with_sequential_ids([*records, noop_delete], "change_id")


def _ingest_messages(random: Random) -> list[dict]:
    values = [
        None,
        "text",
        "12",
        "NaN",
        "é\n😀",
        0,
        -7,
        2**31,
        2**40,
        2**64,
        1.5,
        3.0,
        True,
        [],
        {},
    ]
    fields = [
        "event_id",
        "price",
        "quantity",
        "fill_price",
        "flag_suspicious",
        "timestamp_utc",
    ]
    fields += ["temp", "humidity", "device_name", "Temp", "unknown"]

    def make_event() -> dict:
        return {
            name: random.choice(values)
            for name in random.sample(fields, random.randint(0, 2))
        }

    def make_payload() -> str | None:
        body = random.choice(
            [make_event(), [make_event() for _ in range(random.randint(0, 3))]]
        )
        text = json.dumps(
            body, ensure_ascii=random.random() < 0.5, indent=random.choice([None, 1])
        )
        malformed = [
            None,
            "",
            "ping",
            "null",
            "7",
            "[null]",
            "[[]]",
            "{'temp': 1}",
            text[:-1],
        ]
        malformed += [text + suffix for suffix in (" x", "]", ",1", text)]
        return random.choice([text, text, f" {text}\n", random.choice(malformed)])

    channels = ["record", "record", "batch", "batch", "Record"]
    records = _random_records(
        random, 600, received_at=[at("2026-02-02")], channel=channels
    )
    return _with_sequential_ids(
        [record | {"payload": make_payload()} for record in records], "message_offset"
    )


def _sales_customers(random: Random) -> list[dict]:
    records = _random_records(
        random,
        40,
        customer_id=list(range(25)),
        customer_name=TEXTS,
        city=[None, "Alba", "alba"],
        state=[None, "N"],
        country=[None, "Japan", "Japan", "japan", "Japan ", ""],
        sales_region=[None, "East", "West", "west"],
    )
    return _with_duplicates(random, records)


def _sales_transactions(random: Random) -> list[dict]:
    timestamps = [
        *_boundary_timestamps("2025-12-01", 0),
        *_boundary_timestamps("2026-03-01", 0),
        *_boundary_timestamps("2026-02-15", 0),
    ]
    records = _random_records(
        random,
        600,
        transaction_id=list(range(150)),
        customer_id=[None, *[3] * 10, *range(30)],
        date_time=[None, *timestamps],
        product=TEXTS[:13],
        payment_method=[None, "card", "Card"],
        quantity=[None, -4, 0, 5, 10, 50, 51],
        total_price=[
            None,
            *map(Decimal, ["-9.99", "0.00", "0.01", "12.50", "9999999999.99"]),
        ],
    )
    unpriced = {
        "transaction_id": 999,
        "product": "unpriced",
        "date_time": at("2025-10-31T23:59"),
    }
    return [*_with_duplicates(random, records), unpriced]


def _customer_orders(random: Random) -> list[dict]:
    dates = [
        "2024-12-31",
        "2025-01-01",
        "2025-03-31",
        "2025-04-01",
        "2025-06-30",
        "2025-07-01",
    ]
    dates += [
        "2025-11-30",
        "2025-12-01",
        "2025-12-31",
        "2026-01-01",
        "2026-02-28",
        "2026-03-01",
    ]
    amounts = [
        "-0.0050",
        "0",
        "0.0049",
        "1000",
        "1000.0025",
        "1000.0050",
        "99999999999999.9950",
    ]
    records = _random_records(
        random,
        200,
        customer_id=[None, *range(30)],
        order_date=[None, *map(day, dates)],
        order_amount=[None, None, *map(Decimal, amounts)],
        status=[None, "", "open", "OPEN", " open"],
    )
    return _with_sequential_ids(records, "order_id")


def _ticker_prices(random: Random) -> list[dict]:
    dates = [day("2025-08-25") + dt.timedelta(days=n) for n in range(190)]
    load_times = _boundary_timestamps("2026-03-05", 0)
    records = _random_records(
        random,
        900,
        ticker=["A", "a", "", "PORTFOLIO"],
        price_date=dates,
        close_price=[
            None,
            NAN,
            INF,
            0.0,
            -1.0,
            *[8.0, 9.0, 10.0, 10.0, 11.0, 12.5] * 2,
        ],
        loaded_at=load_times,
    )
    histories = {
        "FLAT": [5.0] * 80,
        "DOUBLING": [1.0, 2.0, 4.0, 8.0],
        "ONE": [3.0],
        "NONE": [NAN],
    }
    records += [
        {
            "ticker": ticker,
            "price_date": date,
            "close_price": price,
            "loaded_at": load_times[0],
        }
        for ticker, prices in histories.items()
        for date, price in zip(dates[100:], prices)
    ]
    return _with_duplicates(random, records, "ticker", "price_date", "loaded_at")


def _random_text(random: Random, num_words: int) -> str:
    return "".join(
        random.choice(SEPARATORS) + random.choice(WORDS) for _ in range(num_words)
    )


def _compliance_docs(random: Random) -> list[dict]:
    texts = [None, "", "?! 😀", "😀 filler " * 40 + "rare word", "rare"]
    texts += [_random_text(random, random.choice([1, 3, 20, 150])) for _ in range(40)]
    texts += ["cash ledger"] * 20
    records = _random_records(
        random, 120, regulation=REGULATIONS, title=TEXTS, doc_text=texts
    )
    return _with_sequential_ids(records, "doc_id")


def _tool_calls(random: Random) -> list[dict]:
    query_texts = [
        None,
        "",
        "?",
        "absent",
        "RARE",
        *(_random_text(random, n % 4 + 1) for n in range(12)),
    ]
    records = _random_records(
        random,
        240,
        called_at=[
            *_boundary_timestamps("2026-02-27", 0),
            at("2025-12-07"),
            at("2020-01-01"),
        ],
        tool_name=["risk", "risk", "search", "search", "Risk"],
        ticker=[
            None,
            "A",
            "a",
            "",
            "PORTFOLIO",
            "PORTFOLIO",
            "FLAT",
            "DOUBLING",
            "ONE",
            "?",
        ],
        period_days=[None, -(2**31), 0, 1, 3, 30, 365, 2**31 - 1],
        confidence_level=[None, NAN, 0.0, 0.5, 0.95, 0.99, 1.0, 95.0],
        query_text=query_texts,
        regulation=[None, "GDPR", *REGULATIONS],
    )
    return _with_sequential_ids(records, "call_id")


def _search_log(random: Random) -> list[dict]:
    timestamps = _boundary_timestamps("2026-02-01", 0)
    return [
        call | {"called_at": random.choice(timestamps)} for call in _tool_calls(random)
    ]


_TABLE_GENERATORS = {
    "daily_stats": _daily_stats,
    "report_rows": _report_rows,
    "trade_files": _trade_files,
    "trading_events": _trading_events,
    "event_changes": _event_changes,
    "ingest_messages": _ingest_messages,
    "sales_customers": _sales_customers,
    "sales_transactions": _sales_transactions,
    "customer_orders": _customer_orders,
    "ticker_prices": _ticker_prices,
    "compliance_docs": _compliance_docs,
    "tool_calls": _tool_calls,
    "search_log": _search_log,
}
