"""Every query that has a SQL statement must return exactly what DuckDB returns for it."""

import importlib
import pkgutil

import pytest

import tickhouse.queries
from tests.helpers import assert_matches_sql, rows
from tickhouse.queries import risk, sales, streams


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(tickhouse.queries.__path__):
        module = importlib.import_module(f"tickhouse.queries.{module_info.name}")
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                query_name = attr_name.removesuffix("_SQL").lower()
                yield pytest.param(getattr(module, query_name), sql, id=query_name)


@pytest.mark.parametrize("query, sql", list(_queries_with_sql()))
def test_query_matches_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize("query, sql", list(_queries_with_sql()))
def test_large_table_plan_matches_sql_on_edge_case_data(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        sales.daily_sales_summary,
        sales.most_active_customer,
        risk.risk_report_requests,
        streams.stream_suspicious_alerts,
    ],
)
def test_results_are_independent_of_session_time_zone(
    spark, awkward_dir, settings, query
):
    def collect_non_double_columns():
        result = query(spark, awkward_dir)
        return rows(
            result, *(name for name, dtype in result.dtypes if dtype != "double")
        )

    utc_rows = collect_non_double_columns()
    settings({"spark.sql.session.timeZone": "Pacific/Chatham"})
    assert collect_non_double_columns() == utc_rows
