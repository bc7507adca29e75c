"""The command-line interface."""

import pytest

from tests.helpers import make_table, rows
from tickhouse import cli
from tickhouse.sources.warehouse import Warehouse


def test_list_prints_queries_with_descriptions(capsys):
    cli.main(["list"])
    assert "customer_count: The number of customers on file." in capsys.readouterr().out


def test_query_prints_or_saves_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(["query", "country_sales", "--data", awkward_dir])
    assert "Japan" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "country_sales",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")), "country") == [("Japan",)]


def test_unknown_query_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "country_sale", "--data", "anywhere"])
    assert "country_sales" in capsys.readouterr().err


def test_load_csv_uses_inferred_schema(spark, tmp_path):
    landing = tmp_path / "landing"
    location = str(tmp_path / "tables")
    landing.mkdir()
    command = ["load-csv", "trades", "--landing", str(landing), "--location", location]
    for name, text in [
        ("a.csv", "\ufeffid,lots\nA,1\n"),
        ("b.csv", "id,lots,kind\nB,.5,bond\n"),
    ]:
        (landing / name).write_text(text, "utf-8")
        cli.main([*command, "--prefix", "kim"])
    trades = Warehouse(spark, location, "kim").stored("trades").read()
    assert rows(trades) == [
        ("a.csv", "A", 1, None, None),
        ("b.csv", "B", None, "bond", '{"lots":".5"}'),
    ]


def test_streaming_job_reads_parquet_directory(spark, warehouse, tmp_path):
    source = str(tmp_path / "events")
    make_table(spark, "trading_events", [{"event_id": "a"}] * 2).write.parquet(source)
    cli.main(
        ["watch-events", "dedup", "--source", source, "--location", warehouse.location]
    )
    assert rows(warehouse.stored("unique_events").read(), "event_id") == [("a",)]


def test_corrections_are_merged_and_consumed_by_separate_commands(
    spark, warehouse, awkward_dir
):
    events, changes = (
        f"{awkward_dir}/{name}.parquet" for name in ("trading_events", "event_changes")
    )
    location_args = ["--location", warehouse.location]
    cli.main(
        ["merge-corrections", "--events", events, "--delivery", changes, *location_args]
    )
    cli.main(["consume-feed", *location_args])
    active_count = (
        warehouse.stored("corrected_events").read().filter("NOT deleted").count()
    )
    totals = rows(warehouse.stored("instrument_totals").read(), "event_count")
    assert sum(count for (count,) in totals) == active_count > 0
