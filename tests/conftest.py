"""Shared fixtures."""

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import data_folder, make_table
from tickhouse.session import build_session
from tickhouse.sources.stored_table import StoredTable
from tickhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tickhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Run the test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for Parquet streaming sources.

    ``feed(table, **defaults)`` returns a function that appends a batch of rows to the source and
    returns a streaming DataFrame over it.
    """

    def create_feed(table: str, **defaults):
        source_dir = str(tmp_path / f"{table}-feed")

        def append_batch(*records: dict):
            batch_df = make_table(spark, table, list(records), **defaults)
            batch_df.coalesce(1).write.parquet(source_dir, mode="append")
            return spark.readStream.schema(batch_df.schema).parquet(source_dir)

        return append_batch

    return create_feed


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that makes the next write to a table fail right after it commits."""
    original_commit = StoredTable._commit
    tables_to_fail = []

    def commit_then_crash(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if tables_to_fail and table.location.endswith(tables_to_fail[0]):
            tables_to_fail.clear()
            raise ConnectionError("crashed")

    monkeypatch.setattr(StoredTable, "_commit", commit_then_crash)
    return tables_to_fail.append
