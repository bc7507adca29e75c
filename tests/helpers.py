"""Helpers for building test DataFrames and comparing results."""

import datetime as dt
import math
import os
from collections.abc import Callable
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickhouse.schemas import TABLE_SCHEMAS
from tickhouse.sources.tables import table_path

NAN, INF = float("nan"), float("inf")


def data_folder(name: str) -> str:
    """Return the path of a dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> dt.datetime:
    """Parse an ISO string as a UTC timestamp."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def day(text: str) -> dt.date:
    """Parse an ISO string as a date."""
    return dt.date.fromisoformat(text)


def make_table(
    spark: SparkSession, name: str, records: list[dict], **defaults
) -> DataFrame:
    """Build an input table from ``records``, filling missing columns with ``defaults`` or null."""
    schema = TABLE_SCHEMAS[name]
    filled = [defaults | record for record in records]
    assert all(set(record) <= set(schema.names) for record in filled)
    return make_frame(
        spark, schema, [[record.get(c) for c in schema.names] for record in filled]
    )


def make_frame(spark: SparkSession, schema, records: list) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow so that reading it starts no Python workers."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = to_arrow_schema(empty_df.schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, r)) for r in records], arrow_schema
    )
    return spark.createDataFrame(table, empty_df.schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as sorted tuples."""
    return _to_sorted_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, with a floating-point tolerance and NaN equal to NaN."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_row_alignment_key), sorted(expected, key=_row_alignment_key)
    ):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of its stages from Spark's status store."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    def list_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        return sc.statusStore().stageList(None, False, False, no_quantiles, None)

    before = list_stages()
    last_id = before.head().stageId() if before.nonEmpty() else -1
    action()
    after = list_stages()
    return list(
        takewhile(
            lambda stage: stage.stageId() > last_id,
            map(after.apply, range(after.size())),
        )
    )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value) -> tuple:
    """Return a sort key that orders nulls first, then NaN, then all other values."""
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0, 0) if value is None else (2, value)


def _row_alignment_key(row: tuple) -> tuple:
    """Return a key that sorts on non-float values first, so rounding error cannot misalign rows."""
    return _sort_key(
        [None if isinstance(value, float) else value for value in row]
    ), _sort_key(row)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
