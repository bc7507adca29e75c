"""Tests for stored tables, catalog registration and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_frame, physical_plan, rows
from tickhouse.session import apply_default_settings, run_concurrently, new_scratch_path
from tickhouse.sources import stored_table
from tickhouse.sources.files import VersionedJsonStore
from tickhouse.sources.warehouse import Warehouse, published_name


@pytest.fixture
def pairs(spark):
    return lambda *records: make_frame(spark, "key string, value int", list(records))


@pytest.fixture
def failing_rows(spark):
    value = F.when(F.col("id") < 9, 1).otherwise(F.raise_error("interrupted"))
    return spark.range(10).select(F.lit("a").alias("key"), value.alias("value"))


def test_append_is_idempotent_for_replayed_batch(warehouse, pairs):
    table = warehouse.stored("t")
    table.append(pairs(("a", 1)), version=0)
    table.append(pairs(("b", 2)), version=1)
    table.append(pairs(("b", 2)), version=1)
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    assert rows(table.read(version=0)) == [("a", 1)]
    assert rows(table.appended_by(1)) == [("b", 2)]
    with pytest.raises(ValueError, match="expects version 2"):
        table.append(pairs(("c", 3)), version=0)


def test_replayed_routed_append_skips_committed_tables(warehouse, pairs):
    batch = pairs(("a", 0), ("b", 1))
    route = F.col("value")
    committed, pending, unused = map(warehouse.stored, ("done", "behind", "unused"))
    committed.append(batch.filter("value = 0"), version=0)
    targets = {
        committed: batch.schema,
        pending: batch.select("key").schema,
        unused: batch.schema,
    }
    for _ in range(2):
        stored_table.StoredTable.append_routed(batch, route, targets, version=0)
        assert [rows(table.read()) for table in targets] == [[("a", 0)], [("b",)], []]


def test_catalog_table_exposes_committed_appends_and_prunes_by_version(
    warehouse, pairs, failing_rows
):
    assert rows(warehouse.publish_appended("t", pairs().schema, "")) == []
    for record in (("a", 1), ("b", 2)):
        warehouse.stored("t").append(pairs(record))
        with pytest.raises(Exception, match="interrupted"):
            warehouse.stored("t").append(failing_rows)
        published = warehouse.publish_appended("t", pairs().schema, "")
    assert rows(published) == [("a", 1), ("b", 2)]
    incremental_df = warehouse.table_scan("t").filter("_commit_version >= 1")
    assert "PartitionFilters: [isnotnull(_commit_version" in physical_plan(
        incremental_df
    )
    assert rows(incremental_df) == [("b", 2, 1)]


def test_failed_write_leaves_table_unchanged(warehouse, pairs, failing_rows):
    table = warehouse.stored("t")
    table.replace(pairs(("a", 0)))
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["key"])):
        with pytest.raises(Exception, match="interrupted"):
            write(failing_rows)
    assert rows(table.read()) == [("a", 0)]
    assert table.next_version() == 1


def test_upserts_keep_latest_row_per_key_across_compaction(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_UPSERT_FOLDERS", 3)
    expected = {}
    for updates in [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {None: 3, "b": None},
        {"c": 4},
        {"a": 5},
    ]:
        warehouse.stored("t").upsert(pairs(*updates.items()), ["key"])
        expected |= updates
        actual = rows(warehouse.stored("t").read())
        assert dict(actual) == expected and len(actual) == len(expected)
    assert len(warehouse.stored("t").commit().folders) == 2


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_UPSERT_FOLDERS", 2)
    table = warehouse.stored("t")
    for size in (10_000, 3, 2):
        table.upsert(spark.range(size).withColumn("size", F.lit(size)), ["id"])
    assert table.commit().folders[:-1] == table.commit(0).folders
    assert rows(table.read().groupBy("size").count()) == [
        (2, 2),
        (3, 1),
        (10_000, 9_997),
    ]


def test_missing_table_reads_as_empty_only_on_request(warehouse, pairs):
    assert rows(warehouse.stored("t").read_or_empty(pairs().schema)) == []
    with pytest.raises(FileNotFoundError):
        warehouse.stored("t").read()


def test_versioned_json_store_counts_versions_and_rejects_overwrites(spark, tmp_path):
    store = VersionedJsonStore(spark, str(tmp_path / "log"))
    for version in range(10):
        assert store.count() == version
        store.write(version, {"n": version})
    with pytest.raises(FileExistsError):
        store.write(3, {"n": "other"})
    assert store.read(3) == {"n": 3}


def test_materialize_view_replaces_rows_description_and_schema(spark, warehouse, pairs):
    warehouse.materialize_view(pairs(("a", 1)), "t", "first")
    warehouse.materialize_view(pairs(("b", 2)), "t", "the desk's \\ second")
    assert rows(spark.sql(f"SELECT * FROM {warehouse.identifier('t')}")) == [("b", 2)]
    assert (
        spark.catalog.getTable(warehouse.identifier("t")).description
        == "the desk's \\ second"
    )
    assert rows(warehouse.materialize_view(spark.range(1), "t", "third")) == [(0,)]


def test_failed_refresh_leaves_catalog_table_readable(warehouse, pairs, failing_rows):
    warehouse.materialize_view(pairs(("a", 1)), "t", "first")
    with pytest.raises(Exception, match="interrupted"):
        warehouse.materialize_view(failing_rows, "t", "second")
    assert rows(warehouse.table_scan("t")) == [("a", 1)]


def test_partitioned_view_supports_pruning_and_refresh(warehouse, pairs):
    warehouse.materialize_view(pairs(("x", 7)), "t", "", partition_by=["value"])
    table = warehouse.materialize_view(
        pairs(("a", 1), ("b", 2)), "t", "", partition_by=["value"]
    )
    assert rows(table) == [("a", 1), ("b", 2)]
    assert "PartitionFilters: [isnotnull(value" in physical_plan(
        table.filter("value = 2")
    )
    assert rows(warehouse.materialize_view(pairs(("c", 3)), "t", "")) == [("c", 3)]


def test_materialize_view_does_not_overwrite_managed_table(warehouse, pairs):
    warehouse.create_typed_table("other", pairs().schema, "")
    pairs(("theirs", 1)).write.saveAsTable(warehouse.identifier("t"))
    with pytest.raises(ValueError, match="is taken"):
        warehouse.materialize_view(pairs(("ours", 2)), "t", "")
    assert rows(warehouse.table_scan("t")) == [("theirs", 1)]


def test_create_typed_table_keeps_existing_rows(warehouse, pairs):
    identifier = warehouse.create_typed_table("t", pairs().schema, "")
    assert warehouse.table_scan("t").dtypes == [("key", "string"), ("value", "int")]
    pairs(("a", 1)).write.insertInto(identifier)
    warehouse.create_typed_table("t", pairs().schema, "")
    assert rows(warehouse.table_scan("t")) == [("a", 1)]


@pytest.mark.parametrize(
    "alias, prefix, expected",
    [
        (None, "", "model"),
        (" top ", "", "top"),
        (None, "kim", "kim_model"),
        (" ", "k", "k_model"),
    ],
)
def test_published_name(alias, prefix, expected):
    assert published_name("model", alias, prefix) == expected


@pytest.mark.parametrize("as_view", [True, False])
def test_user_prefixes_isolate_published_models(spark, tmp_path, pairs, as_view):
    names = {}
    for user in ("ana", "bo"):
        warehouse = Warehouse(
            spark, str(tmp_path / "a shared 100% folder"), prefix=user
        )
        names[user] = warehouse.publish_model(
            pairs((user, 1)), "model", "", " top ", as_view
        )
    assert names["ana"].endswith("`ana_top`")
    assert [rows(spark.table(name)) for name in names.values()] == [
        [("ana", 1)],
        [("bo", 1)],
    ]


def _stub_session(master: str, conf: dict):
    """Return a stub session, since a real one cannot change its master or checkpoint directory."""
    state = {}
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: state.get("folder"),
        setCheckpointDir=lambda path: state.update(folder=path),
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    yarn_session = _stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(yarn_session, "x").startswith("hdfs:///shared/x-")
    assert new_scratch_path(yarn_session, "x") != new_scratch_path(yarn_session, "x")


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        urlparse(new_scratch_path(_stub_session("local[2]", {}), "x")).path
    ).parent.is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(_stub_session("yarn", {}), "x")


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with apply_default_settings(spark, {configured_key: "3", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
