"""Run the ready-made queries and the scheduled jobs."""

import argparse
import difflib
import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import tickhouse.queries
from tickhouse.operators.cleaning import BAD_CODES
from tickhouse.operators.drift import MAX_COLUMNS
from tickhouse.operators.events import deduplicate_events
from tickhouse.operators.market import TRADING_RULES
from tickhouse.operators.quality import downgrade_fail_to_drop
from tickhouse.plans import (
    csv_loads,
    event_corrections,
    event_feed,
    knowledge_base,
    market_refresh,
    message_ingest,
    report_refresh,
    sales_reports,
)
from tickhouse.plans.market_update import update_market
from tickhouse.schemas import TABLE_SCHEMAS
from tickhouse.session import build_session
from tickhouse.sources.tables import build_file_stream_reader, read_table
from tickhouse.sources.warehouse import Warehouse
from tickhouse.sources.workbooks import read_workbooks
from tickhouse.streaming import event_tables, file_ingest, monitors, totals

Query = Callable[[SparkSession, str], DataFrame]

DRIFT_MODES = {
    "add-columns": file_ingest.ingest_with_schema_evolution,
    "rescue": file_ingest.ingest_with_rescued_data,
    "ignore": file_ingest.ingest_with_fixed_schema,
}
EVENT_JOBS = {
    "dedup": event_tables.deduplicate_events,
    "validate": event_tables.validate_events,
    "venues": monitors.monitor_venues,
    "sessions": monitors.track_sessions,
    "alerts": monitors.alert_on_suspicious_events,
    "positions": totals.track_net_positions,
}
_INPUT_HELP = {
    "data": "folder of the input tables",
    "delivery": "Parquet file or folder of the rows to take in",
    "landing": "folder in which files arrive",
    "source": "append-only folder of Parquet files, read as a stream",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then preview its result or write the full result to Parquet."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    result = args.run(build_session(f"tickhouse {args.command}"), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def discover_queries() -> dict[str, Query]:
    """Return the public query functions in :mod:`tickhouse.queries`, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(
        tickhouse.queries.__path__, "tickhouse.queries."
    ):
        for name, member in inspect.getmembers(importlib.import_module(module.name)):
            is_local = inspect.isfunction(member) and member.__module__ == module.name
            if (
                is_local
                and name[0] != "_"
                and "data_dir" in inspect.signature(member).parameters
            ):
                queries[name] = member
    return queries


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a ready-made query"""
    return args.name(spark, args.data)


def _refresh_market(spark: SparkSession, args: Namespace) -> DataFrame:
    """load new statistics files and rebuild the market tables"""
    return market_refresh.refresh_market(
        spark,
        args.landing,
        args.location,
        args.prefix,
        schema=args.schema,
        **_market_options(args),
    )


def _update_market(spark: SparkSession, args: Namespace) -> DataFrame:
    """load new statistics files and restate only the dates that they touch"""
    return update_market(
        _make_warehouse(spark, args), args.landing, **_market_options(args)
    )


def _market_options(args: Namespace) -> dict:
    return {
        "bad_codes": args.bad_code or BAD_CODES,
        "rules": (
            downgrade_fail_to_drop(TRADING_RULES)
            if args.drop_undated
            else TRADING_RULES
        ),
    }


def _refresh_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """rebuild the report tables from spreadsheet workbooks"""
    sheet_rows = read_workbooks(spark, args.landing)
    return report_refresh.refresh_reports(_make_warehouse(spark, args), sheet_rows)


def _refresh_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """rebuild the dashboard's dataset and the daily sales report"""
    warehouse = _make_warehouse(spark, args)
    transactions = read_table(spark, args.data, "sales_transactions")
    customers = read_table(spark, args.data, "sales_customers")
    sales_reports.publish_dashboard_dataset(warehouse, transactions, customers)
    return sales_reports.refresh_daily_sales_report(warehouse, transactions)


def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """append new CSV files to a table, inferring its schema on the first run"""
    warehouse = _make_warehouse(spark, args)
    column_limit = {"max_columns": args.max_columns}
    if not warehouse.saved_schema(args.table).load():
        csv_loads.infer_csv_schema(warehouse, args.landing, args.table, **column_limit)
    options = column_limit if args.on_drift == "add-columns" else {}
    return DRIFT_MODES[args.on_drift](warehouse, args.landing, args.table, **options)


def _ingest_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """turn new JSON messages into events and device readings"""
    messages = (
        build_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS["ingest_messages"])
        .parquet(args.source)
    )
    message_ingest.ingest_device_readings(messages, _make_warehouse(spark, args))
    return message_ingest.ingest_events(
        messages, args.location, args.prefix, args.schema
    )


def _run_event_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """bring a table that follows the trading events up to date"""
    events = (
        build_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS["trading_events"])
        .parquet(args.source)
    )
    return EVENT_JOBS[args.job](events, _make_warehouse(spark, args))


def _read_change_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """show what ingested messages added to the processed table, from a version on"""
    return message_ingest.read_processed_event_feed(
        _make_warehouse(spark, args), args.since_version
    )


def _merge_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge a delivery of corrections into the event table, and store its change feed"""
    warehouse = _make_warehouse(spark, args)
    if args.events:
        events = deduplicate_events(spark.read.parquet(args.events))
        event_corrections.init_corrected_events(warehouse, events)
    event_feed.merge_delivery(warehouse, spark.read.parquet(args.delivery))
    return event_corrections.corrected_events(warehouse)


def _consume_change_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """bring the totals per instrument up to date from the unread change feed"""
    return event_feed.consume_feed(_make_warehouse(spark, args))


def _index_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """add new compliance documents to a standing search index"""
    return knowledge_base.add_documents(spark.read.parquet(args.delivery), args.index)


def _answer_searches(spark: SparkSession, args: Namespace) -> DataFrame:
    """answer new search calls from a standing index"""
    return knowledge_base.answer_searches(spark.read.parquet(args.delivery), args.index)


def _make_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.location, args.prefix, args.schema)


def _get_query(name: str) -> Query:
    queries = discover_queries()
    if name not in queries:
        similar = ", ".join(difflib.get_close_matches(name, queries)) or "none"
        raise argparse.ArgumentTypeError(
            f"no query is called {name} (similar names: {similar})"
        )
    return queries[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, run: Callable, input_arg: str | None = None, warehouse: bool = True
    ):
        sub = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        if input_arg:
            sub.add_argument(
                f"--{input_arg}", required=True, help=_INPUT_HELP[input_arg]
            )
        sub.add_argument(
            "--output", help="save the result as Parquet in this new folder"
        )
        if warehouse:
            sub.add_argument(
                "--location", required=True, help="folder for tables and progress"
            )
            sub.add_argument(
                "--prefix", default="", help="goes before every table name"
            )
            sub.add_argument("--schema", help="catalog schema for the tables")
        return sub

    add_command("query", _run_query, "data", warehouse=False).add_argument(
        "name", type=_get_query
    )
    for name, run in (
        ("refresh-market", _refresh_market),
        ("update-market", _update_market),
    ):
        market_cmd = add_command(name, run, "landing")
        market_cmd.add_argument(
            "--bad-code", action="append", help="a code that marks headings; repeatable"
        )
        market_cmd.add_argument(
            "--drop-undated",
            action="store_true",
            help="leave out undated rows instead of failing",
        )
    add_command("refresh-reports", _refresh_reports, "landing")
    add_command("refresh-sales", _refresh_sales, "data")
    load_cmd = add_command("load-csv", _load_csv, "landing")
    load_cmd.add_argument("table")
    load_cmd.add_argument("--on-drift", choices=DRIFT_MODES, default="add-columns")
    load_cmd.add_argument(
        "--max-columns",
        type=int,
        default=MAX_COLUMNS,
        help="refuse more new headings than this",
    )
    add_command("ingest-messages", _ingest_messages, "source")
    add_command("read-feed", _read_change_feed).add_argument(
        "--since-version", type=int, default=0
    )
    add_command("merge-corrections", _merge_corrections, "delivery").add_argument(
        "--events", help="the trading events to start from, on the first run"
    )
    add_command("consume-feed", _consume_change_feed)
    for name, run in (
        ("index-documents", _index_documents),
        ("answer-searches", _answer_searches),
    ):
        index_cmd = add_command(name, run, "delivery", warehouse=False)
        index_cmd.add_argument(
            "--index", required=True, help="folder of the index and its answers"
        )
    add_command("watch-events", _run_event_job, "source").add_argument(
        "job", choices=EVENT_JOBS
    )
    return parser
