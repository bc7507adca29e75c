"""Landing directories, schema inference and the three strategies for handling schema drift."""

import csv
import io
import os
from random import Random

import pytest
from pyspark.sql.types import StructType

from tests.helpers import NAN, assert_same_rows, day, make_table, physical_plan, rows
from tickhouse.plans import csv_loads
from tickhouse.sources.csv_files import scan_csv_files, parse_csv_files
from tickhouse.sources.landing import land_files, list_files
from tickhouse.sources.tables import read_table
from tickhouse.sources.typed_csv import EMPTY_STRING_SENTINEL, parse_typed_rows
from tickhouse.streaming import file_ingest

FIRST_DAY_CSV = "id,amount\nA,1\n"
SECOND_DAY_CSV = "kind,id,amount\r\nbond,B,2\r\n,C,x\r\n"
SCHEMA = StructType().add("id", "string").add("amount", "string")
TYPED_SCHEMA = (
    StructType().add("id", "string").add("day", "date").add("amount", "double")
)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes CSV files to the landing directory and returns its path."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_files(**texts: str) -> str:
        for name, text in texts.items():
            (landing_dir / f"{name}.csv").write_bytes(text.encode())
        return str(landing_dir)

    return write_files


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 200, 0])
def test_whole_and_split_file_parsing_matches_stdlib_reader(
    spark, awkward_dir, settings, tmp_path, whole_file_bytes
):
    archive = read_table(spark, awkward_dir, "trade_files")
    long_field = 'a,b\n1,"' + 'line ""quoted""\r\n\n' * 100 + '"\n"x\ny","z\nw"\n2,3'
    extra = make_table(
        spark, "trade_files", [{"file_name": "long.csv", "file_text": long_field}]
    )
    land_files(archive.union(extra), str(tmp_path))
    expected = []
    for name, text in rows(archive.union(extra), "file_name", "file_text"):
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        if records and name.endswith(".csv"):
            expected += [(name, records[0], fields) for fields in [None, *records[1:]]]

    settings({"spark.sql.files.maxPartitionBytes": "256"})
    files = scan_csv_files(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    parsed = parse_csv_files(files)
    assert_same_rows(rows(parsed.records), expected)
    assert_same_rows(
        rows(parsed.headers), [row[:2] for row in expected if row[2] is None]
    )


def test_whole_and_split_file_parsers_agree_on_arbitrary_text(spark, settings, land):
    rng = Random(1)
    tokens = ["a", "é", ",", '"', '""', "\r", "\n", "\r\n", " ", chr(0xFEFF)]
    # Synthetic, deliberately malformed files.
    texts = ["a,b\r\n1,2\r", 'a,b\n1,x"y\n2,z\n', '"\n\n', "a\r\r\n"]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(200)]
    landing = land(**{f"f{n}": text for n, text in enumerate(texts)})
    settings({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"})
    whole, split = (
        rows(
            parse_csv_files(
                scan_csv_files(spark, landing, whole_file_bytes=size), "quoted"
            ).records
        )
        for size in (1 << 20, 0)
    )
    assert whole == split and ("f0.csv", ["a", "b"], ["1", "2"]) in whole


def test_each_field_is_looked_up_and_cast_once(spark, land):
    records = parse_csv_files(
        scan_csv_files(spark, land(first=FIRST_DAY_CSV)), EMPTY_STRING_SENTINEL
    ).records
    plan = physical_plan(parse_typed_rows(records, TYPED_SCHEMA))
    assert (plan.count("array_position("), plan.count("try_cast(")) == (3, 2)


def test_malformed_records_are_cast_without_dropping_rows(spark, land):
    # Synthetic, deliberately malformed files.
    landing = land(
        gaps='id,day,amount\n,,\n"","",""\n\nA\nA\n',
        moved="amount,id,id,day\nNaN,B,other,2026-01-05\nmany,C,,soon,x,y\n",
        clashing="text_0,value_0,ID\nt,v,D\n",
        header_only="id,day,amount\n",
        empty="",
    )
    schema = (
        StructType([*TYPED_SCHEMA]).add("value_0", "string").add("text_0", "string")
    )
    records = parse_csv_files(
        scan_csv_files(spark, landing), EMPTY_STRING_SENTINEL
    ).records
    rescued_data = '{"day":"soon","amount":"many","_beyond_header":"x,y"}'
    expected = [
        (None, None, None, None, None, None, "gaps.csv"),
        ("", None, None, None, None, '{"day":"","amount":""}', "gaps.csv"),
        *[("A", None, None, None, None, None, "gaps.csv")] * 2,
        ("B", day("2026-01-05"), NAN, None, None, None, "moved.csv"),
        ("C", None, None, None, None, rescued_data, "moved.csv"),
        (None, None, None, "v", "t", None, "clashing.csv"),
    ]
    assert_same_rows(rows(parse_typed_rows(records, schema)), expected)


def test_list_files_includes_top_level_and_nested_files(spark, land, tmp_path):
    landing = land(**{f"f{n}": "x" * n for n in range(50)})
    (tmp_path / "landing/a/b/empty").mkdir(parents=True)
    (tmp_path / "landing/a/b/deep.txt").write_text("abc")
    expected = [("deep.txt", 3, False), *((f"f{n}.csv", n, True) for n in range(50))]
    assert rows(list_files(spark, landing)) == sorted(expected)


def test_column_limit_reports_offending_file_and_is_configurable(warehouse, land):
    landing = land(good=SECOND_DAY_CSV, headless="1,2,3,4\n")
    with pytest.raises(ValueError, match=r"headless.csv \(4\)"):
        file_ingest.ingest_with_schema_evolution(
            warehouse, landing, "t", SCHEMA, max_columns=3
        )
    assert (
        file_ingest.ingest_with_schema_evolution(
            warehouse, landing, "t", SCHEMA, max_columns=5
        ).count()
        == 2
    )


def test_land_files_prevents_path_traversal_and_overwrites(spark, tmp_path):
    names = ["../up.csv", "/root.csv", "..", ".hidden", "a.gz"]
    for text in ("é", "a second, longer text"):
        files = [{"file_name": name, "file_text": text} for name in names]
        land_files(make_table(spark, "trade_files", files), str(tmp_path / "in 100%"))
    assert [path.name for path in tmp_path.iterdir()] == ["in 100%"]
    listing = list_files(spark, str(tmp_path / "in 100%"))
    assert rows(listing) == sorted((name, 2, name.endswith(".csv")) for name in names)


def test_new_column_fails_load_once_and_evolves_schema(warehouse, land):
    def load():
        return file_ingest.ingest_with_schema_evolution(
            warehouse, land(), "t", SCHEMA, restart=False
        )

    land(first=FIRST_DAY_CSV)
    load()
    land(second=SECOND_DAY_CSV)
    with pytest.raises(file_ingest.NewColumnsFound) as exc_info:
        load()
    assert exc_info.value.columns == ["kind"]
    assert warehouse.saved_schema("t").load().names == ["id", "amount", "kind"]
    assert rows(warehouse.stored("t").read()) == [("first.csv", "A", "1")]

    expected = [("A", "1", None), ("B", "2", "bond"), ("C", "x", None)]
    assert rows(load(), "id", "amount", "kind") == expected
    assert rows(load(), "id", "amount", "kind") == expected


def test_late_arriving_file_with_old_mtime_is_loaded(warehouse, land):
    assert (
        rows(file_ingest.ingest_with_fixed_schema(warehouse, land(), "t", SCHEMA)) == []
    )
    file_ingest.ingest_with_fixed_schema(
        warehouse, land(first=FIRST_DAY_CSV), "t", SCHEMA
    )
    os.utime(os.path.join(land(old=SECOND_DAY_CSV), "old.csv"), (10**9, 10**9))
    loaded = file_ingest.ingest_with_fixed_schema(warehouse, land(), "t", SCHEMA)
    assert rows(loaded) == [
        ("first.csv", "A", "1"),
        ("old.csv", "B", "2"),
        ("old.csv", "C", "x"),
    ]


def test_extra_columns_can_be_rescued_into_custom_column(warehouse, land):
    loaded = file_ingest.ingest_with_fixed_schema(
        warehouse, land(a=SECOND_DAY_CSV), "t", SCHEMA, "others"
    )
    assert rows(loaded, "id", "others") == [("B", '{"kind":"bond"}'), ("C", None)]


def test_later_loads_use_inferred_schema_and_rescue_mismatches(warehouse, land):
    with pytest.raises(ValueError, match="no saved schema"):
        file_ingest.ingest_with_rescued_data(warehouse, land(), "t")
    schema_report = csv_loads.infer_csv_schema(
        warehouse, land(first=FIRST_DAY_CSV), "t"
    )
    assert rows(schema_report, "column_no", "inferred_type") == [
        (1, "string"),
        (2, "bigint"),
    ]

    loaded = file_ingest.ingest_with_rescued_data(
        warehouse, land(second=SECOND_DAY_CSV), "t"
    )
    assert rows(loaded.drop("file_name")) == [
        ("A", 1, None),
        ("B", 2, '{"kind":"bond"}'),
        ("C", None, '{"amount":"x"}'),
    ]


def test_schema_drift_blocks_load_only_for_added_columns(warehouse, land):
    warehouse.saved_schema("t").save(SCHEMA)
    report = csv_loads.detect_drift_and_load(warehouse, land(narrow="id\nA\n"), "t")
    assert rows(report) == [("narrow.csv", "amount", "missing", None, False)]
    assert rows(warehouse.table_scan("t")) == [("narrow.csv", "A", None)]

    report = csv_loads.detect_drift_and_load(warehouse, land(wide=SECOND_DAY_CSV), "t")
    assert ("wide.csv", "kind", "added", 1, True) in rows(report)
    assert rows(warehouse.table_scan("t")) == [("narrow.csv", "A", None)]


def test_seeding_is_idempotent(warehouse, land):
    landing = land(seed="product_id,traded_contracts\nA,2\nA,--\n")
    for as_view in (False, True):
        totals = csv_loads.build_product_totals(warehouse, landing, as_view=as_view)
        assert rows(totals) == [("trade_totals", "A", 2, 2, None)]
