"""Cleaning, data quality rules and refresh jobs for the exchange statistics."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    at,
    day,
    make_table,
    physical_plan,
    rows,
)
from tickhouse import cli
from tickhouse.operators import market, quality, reconciliation
from tickhouse.plans import (
    checked_tables,
    market_refresh,
    market_update,
    report_refresh,
)
from tickhouse.plans.late_files import refresh_daily_summary
from tickhouse.schemas import STATISTICS_MEASURES, STATISTICS_SCHEMA
from tickhouse.sources.typed_csv import land_csv_rows
from tickhouse.sources.warehouse import Warehouse

MONDAY = day("2026-01-05")
TUESDAY = day("2026-01-06")
ALL_NAN = dict.fromkeys(STATISTICS_MEASURES, NAN)
RULE_COUNT_COLUMNS = ("rule_name", "passed_rows", "failed_rows", "unknown_rows")


@pytest.fixture
def stats(spark):
    """Return a factory for `daily_stats` DataFrames whose rows default to regular product rows."""
    defaults = {"report_date": MONDAY, "product_code": "P", "sub_category": "Futures"}
    metadata = {"source_file": "first.csv", "landed_at": at("2026-01-07")}
    return lambda *records: make_table(
        spark, "daily_stats", list(records), **defaults, **metadata
    )


def test_activity_filter_uses_raw_values(stats):
    raw = stats(
        ALL_NAN | {"product_code": "all NaN"},
        ALL_NAN | {"product_code": "only a ratio", "pc_ratio": 1.0},
        ALL_NAN | {"product_code": "one null", "volume_eur_year": None},
        {"product_code": "all null"},
    )
    trading = market.daily_trading(raw)
    assert rows(trading, "product_code", "volume_eur") == [
        ("all null", None),
        ("one null", None),
    ]


def test_header_and_subtotal_filters_use_exact_match(stats):
    codes = [
        {"product_code": code} for code in ("--", " --", "Product Settle Type", None)
    ]
    sub_categories = [{"sub_category": name} for name in ("Sum", "sum", None)]
    products = market.build_product_dimension(stats(*codes, *sub_categories))
    assert rows(products, "product_code", "sub_category") == [
        (" --", "Futures"),
        ("P", "sum"),
    ]
    assert len(rows(market.build_product_dimension(stats(*codes), bad_codes=[]))) == 3


def test_product_performance_sums_daily_but_not_cumulative_measures(stats):
    raw = stats(
        {"traded_contracts": 2.0, "traded_contracts_month": 10.0},
        {"traded_contracts": -5.0, "traded_contracts_month": 7.0},
    )
    performance = market.product_performance(market.daily_trading(raw))
    assert rows(performance, "daily_contracts", "mtd_contracts", "pc_ratio") == [
        (-3.0, 10.0, None)
    ]


def test_top_movers_breaks_ties_by_ascending_code_and_sorts_nulls_last(stats):
    volumes = {"A": None, "B": 5.0, "C": 5.0, "D": 9.0}
    raw = stats(
        *({"product_code": code, "volume_eur": eur} for code, eur in volumes.items())
    )
    movers = market.top_movers(market.product_performance(raw), n=2)
    assert rows(movers, "volume_rank", "product_code") == [(1, "D"), (2, "B")]


def test_rules_warn_drop_and_count_nulls_as_unknown(stats):
    raw = stats(*({"volume_eur": value} for value in (1.0, 0.0, -1.0, None)))
    condition = {"not_negative": "volume_eur >= 0"}
    warned = quality.expect_warn(raw, condition)
    dropped = quality.expect_drop(raw, condition)
    assert dict(rows(warned.rows, "volume_eur", "broken_rules")) == {
        1.0: None,
        0.0: None,
        -1.0: "not_negative",
        None: "not_negative",
    }
    assert rows(dropped.rows, "volume_eur") == [(0.0,), (1.0,)]
    for result in (warned, dropped):
        (counts,) = result.counts()
        assert [counts[name] for name in RULE_COUNT_COLUMNS] == [
            "not_negative",
            2,
            2,
            1,
        ]


def test_fail_rule_raises_even_if_its_column_is_not_selected(stats):
    result = quality.expect_fail(
        stats({}, {"report_date": None}), {"dated": "report_date IS NOT NULL"}
    )
    with pytest.raises(Exception, match="breaks the rule dated"):
        result.rows.count()


def test_drop_rule_does_not_mask_fail_rule(stats):
    rules = [
        quality.Rule("has_volume", "volume_eur > 0", quality.DROP),
        quality.Rule("dated", "report_date IS NOT NULL", quality.FAIL),
    ]
    with pytest.raises(Exception, match="breaks the rule dated"):
        quality.apply_rules(stats({"report_date": None}), rules).rows.count()


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="ignore"):
        quality.Rule("any", "true", "ignore")


def test_failed_delivery_publishes_no_rows(warehouse, stats):
    raw = stats(
        {}, {"source_file": "bad.csv"}, {"source_file": "bad.csv", "report_date": None}
    )
    rule = quality.Rule("dated", "report_date IS NOT NULL", quality.FAIL)
    report = checked_tables.publish_valid_deliveries(
        warehouse, raw, "t", "source_file", [rule]
    )
    assert rows(report) == [
        ("bad.csv", 2, 1, "failed", 0),
        ("first.csv", 1, 0, "published", 1),
    ]
    assert rows(warehouse.table_scan("t"), "source_file") == [("first.csv",)]


def test_extreme_values_round_trip_through_csv(warehouse, stats, tmp_path):
    names = [
        "",
        None,
        " ",
        '""',
        "\r",
        "\n",
        "\\",
        '\\"',
        "a\0b",
        "\0",
        "﻿x",
        "x" * 100_000,
    ]
    measures = [INF, -INF, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    raw = stats(
        *({"product_name": name} for name in names),
        *({"volume_eur": value} for value in measures),
        {"report_date": day("0001-01-01")},
        {"report_date": None, "product_code": None, "sub_category": None},
    ).drop("landed_at")
    land_csv_rows(raw, str(tmp_path / "landing"))
    loaded = market_refresh.ingest_statistics(warehouse, str(tmp_path / "landing"))
    assert_same_rows(rows(loaded, *raw.columns), rows(raw))
    assert set(rows(loaded, "_rescued_data")) == {(None,)}


def test_large_source_is_split_across_landing_files(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    values = {"volume_eur": F.col("id").cast("double")}
    columns = [
        values.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name)
        for f in STATISTICS_SCHEMA
    ]
    raw = spark.range(0, 20_000, 1, 8).select(
        *columns, F.lit("big.csv").alias("source_file")
    )
    land_csv_rows(raw, str(tmp_path / "landing"))
    assert len(list(tmp_path.glob("landing/*/big.csv"))) > 1
    loaded = market_refresh.ingest_statistics(warehouse, str(tmp_path / "landing"))
    assert rows(loaded, *raw.columns) == rows(raw)


def test_nan_parsing_is_case_insensitive(warehouse, tmp_path):
    lines = [
        ",".join(STATISTICS_SCHEMA.names),
        "2026-01-05,P,,,Futures,," + ",".join(["nan"] * 14),
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/quiet.csv").write_text("\r\n".join(lines))
    raw = market_refresh.ingest_statistics(warehouse, str(tmp_path / "landing"))
    assert (raw.count(), market.daily_trading(raw).count()) == (1, 0)


def test_ingest_handles_reordered_missing_and_added_columns_without_data_loss(
    warehouse, tmp_path, crash_after
):
    def load(**texts: str):
        (tmp_path / "landing").mkdir(exist_ok=True)
        for name, text in texts.items():
            (tmp_path / f"landing/{name}.csv").write_text(text)
        return market_refresh.ingest_statistics(warehouse, str(tmp_path / "landing"))

    header = "report_date,product_code,volume_eur,sub_category"
    load(a=f'{header}\n2026-01-05,A,"1,234",F\nsoon,"",2,Sum,x,y\n')
    header = "sub_category,volume_eur,Source_File,a.b c,product_code,report_date"
    crash_after(market_refresh.RAW_STATISTICS)
    with pytest.raises(ConnectionError):
        load(b=f"{header}\nF,3,own,new,B,2026-01-06")
    columns = (
        "report_date",
        "product_code",
        "volume_eur",
        "Source_File_",
        "`a.b c`",
        "_rescued_data",
    )
    assert rows(load(), *columns) == [
        (None, "", 2.0, None, None, '{"report_date":"soon","_beyond_header":"x,y"}'),
        (MONDAY, "A", None, None, None, '{"volume_eur":"1,234"}'),
        (TUESDAY, "B", 3.0, "own", "new", None),
    ]
    assert "PartitionFilters: [isnotnull(report_date" in physical_plan(
        market.dated(load())
    )
    ranking = market_update.update_market(warehouse, str(tmp_path / "landing"))
    assert rows(ranking, "product_code", "daily_volume_eur") == [
        ("A", None),
        ("B", 3.0),
    ]


def test_refresh_resumes_and_preserves_published_tables_on_failure(
    spark, stats, tmp_path
):
    landing = str(tmp_path / "landing")
    location = str(tmp_path / "tables")
    warehouse = Warehouse(spark, location, prefix="kim")

    def refresh(*records):
        land_csv_rows(stats(*records).drop("landed_at"), landing)
        ranking = market_refresh.refresh_market(
            spark, landing, location, "kim", bad_codes=["skip"]
        )
        return [
            (row.volume_rank, row.product_code, row.daily_volume_eur)
            for row in ranking.collect()
        ]

    assert refresh({"volume_eur": -1.0}, {"product_code": "skip"}) == [(1, "P", -1.0)]
    log = checked_tables.rule_log(warehouse, "silver_daily_trading")
    assert ("valid_volume_eur", 0, 1, 0) in rows(log, *RULE_COUNT_COLUMNS)

    # Simulate a new session, which starts with an empty catalog.
    for table in spark.catalog.listTables(warehouse.schema):
        if not table.isTemporary:
            assert table.name.startswith("kim_") and table.description
            spark.sql(f"DROP TABLE {warehouse.schema}.{table.name}")
    (tmp_path / "landing/notes.txt").write_text("not statistics")
    second = {"product_code": "Q", "volume_eur": 4.0, "source_file": "second.csv"}
    assert refresh(second) == [(1, "Q", 4.0), (2, "P", -1.0)]

    with pytest.raises(Exception, match="valid_report_date"):
        refresh({"report_date": None, "source_file": "third.csv"})
    assert warehouse.table_scan("bronze_daily_stats").count() == 4
    for name in ("silver_daily_trading", "silver_products", "gold_top_movers"):
        assert rows(warehouse.table_scan(name), "product_code") == [("P",), ("Q",)]


def test_incremental_update_rewrites_only_affected_dates_and_matches_full_refresh(
    warehouse, stats, tmp_path
):
    landing = str(tmp_path / "landing")

    def update(source_file, *records):
        delivery = stats(*(record | {"source_file": source_file} for record in records))
        land_csv_rows(delivery.drop("landed_at"), landing)
        return market_update.update_market(warehouse, landing)

    update(
        "a.csv",
        {"volume_eur": 5.0},
        {"volume_eur": 1.0, "report_date": day("0001-01-01")},
    )
    ranking = update(
        "b.csv", {"volume_eur": -3.0}, {"volume_eur": 4.0, "product_code": "Q"}
    )
    recomputed = warehouse.stored(market_update.TOP_MOVERS).appended_by(1)
    assert rows(recomputed, "report_date", "volume_rank", "product_code") == [
        (MONDAY, 1, "Q"),
        (MONDAY, 2, "P"),
    ]
    for name in (
        "daily_trading",
        "category_summary",
        "product_performance",
        "top_movers",
    ):
        table = warehouse.stored(f"current_{name}")
        assert table.partitions_of(1) == {"report_date=2026-01-05"}
        assert "PartitionFilters: [isnotnull(" in physical_plan(
            market.dated(table.read())
        )
        affected_df = table.read(partitions=table.partitions_of(1))
        assert all("2026-01-05" in file for file in affected_df.inputFiles())
    log = checked_tables.rule_log(warehouse, market_update.TRADING)
    assert ("valid_volume_eur", 1, 1, 0) in rows(log, *RULE_COUNT_COLUMNS)

    rebuilt = market_refresh.refresh_market(
        warehouse.spark, landing, warehouse.location
    )
    assert rows(ranking) == rows(rebuilt)
    with pytest.raises(Exception, match="valid_report_date"):
        update("c.csv", {"volume_eur": 9.0}, {"report_date": None})
    for name in ("category_summary", "product_performance", "top_movers"):
        current = warehouse.stored(f"current_{name}").read()
        assert rows(current) == rows(warehouse.table_scan(f"gold_{name}"))

    options = ["--landing", landing, "--location", warehouse.location, "--drop-undated"]
    for command in ("update-market", "refresh-market"):
        cli.main([command, *options, "--output", str(tmp_path / command)])
        resumed = warehouse.spark.read.parquet(str(tmp_path / command))
        assert (1, "P", 11.0) in rows(
            resumed, "volume_rank", "product_code", "daily_volume_eur"
        )


def test_duplicate_files_require_identical_row_multisets(stats):
    row_a = {"volume_eur": NAN}
    row_b = {"product_name": ""}
    files = {
        "a": [row_a, row_a, row_b],
        "reordered": [row_b, row_a, row_a],
        "other repeats": [row_a, row_b, row_b],
        "null for NaN": [{}, {}, row_b],
        "other column": [row_a, row_a, {"category": ""}],
    }
    raw = stats(
        *(
            row | {"source_file": name}
            for name, records in files.items()
            for row in records
        )
    )
    duplicates = reconciliation.find_duplicate_files(raw)
    assert rows(duplicates, "source_file", "original_file", "row_count") == [
        ("reordered", "a", 3)
    ]


def test_late_files_rewrite_only_affected_groups(warehouse, stats):
    early = [
        {"traded_contracts": 1.0},
        {"traded_contracts": 2.0, "report_date": TUESDAY},
    ]
    late = {
        "traded_contracts": 4.0,
        "report_date": TUESDAY,
        "landed_at": at("2026-01-20"),
    }
    all_stats = stats(*early, late, late | {"category": "new"})
    refresh_daily_summary(warehouse, stats(*early))

    metrics = ("total_contracts", "product_count")
    for _ in range(2):
        summary = refresh_daily_summary(warehouse, all_stats, run_no=2)
        expected = [(1.0, 1, "kept"), (4.0, 1, "inserted"), (6.0, 1, "updated")]
        assert rows(summary, *metrics, "last_action") == expected
    written = warehouse.stored("gold_daily_summary").appended_by(1)
    assert rows(written, "report_date") == [(TUESDAY,), (TUESDAY,)]

    noop_summary = refresh_daily_summary(warehouse, all_stats)
    assert rows(noop_summary, *metrics) == rows(summary, *metrics)
    assert set(rows(noop_summary, "last_action")) == {("kept",)}


@pytest.mark.parametrize(
    "landed_at", ["2026-01-07", "2026-01-01"], ids=["same time", "earlier"]
)
def test_late_file_is_counted_regardless_of_landing_time(
    warehouse, stats, crash_after, landed_at
):
    first = {"traded_contracts": 1.0}
    second = {
        "traded_contracts": 100.0,
        "source_file": "second.csv",
        "landed_at": at(landed_at),
    }
    refresh_daily_summary(warehouse, stats(first))
    crash_after("gold_daily_summary_deliveries")
    with pytest.raises(ConnectionError):
        refresh_daily_summary(warehouse, stats(first, second))
    summary = refresh_daily_summary(warehouse, stats(first, second))
    assert rows(summary, "total_contracts", "last_action") == [(101.0, "updated")]


def test_workbook_refresh_logs_rule_counts_and_overwrites_tables(spark, warehouse):
    measures = [("1,000", "-2"), ("-1", "5"), ("n/a", "5")]
    records = [
        {"row_no": row_no, "cells": ["Futures", "G", "P", "Name", *cells]}
        for row_no, cells in enumerate(measures)
    ]
    sheet = make_table(
        spark, "report_rows", records, workbook="w", sheet_name="s", report_date=MONDAY
    )
    for _ in range(2):
        summary = report_refresh.refresh_reports(warehouse, sheet)
        assert rows(summary, "total_contracts", "total_volume_eur") == [(1000.0, -2.0)]
    log = rows(
        checked_tables.rule_log(warehouse, "silver_report_rows"), *RULE_COUNT_COLUMNS
    )
    assert (
        log
        == [("valid_traded_contracts", 1, 2, 1)] * 2
        + [("valid_volume_eur", 2, 1, 0)] * 2
    )
