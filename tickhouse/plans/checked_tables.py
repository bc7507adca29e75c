"""Write tables validated against data quality rules."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.quality import ValidatedRows, Rule, validate_deliveries
from tickhouse.operators.skew import salted_join
from tickhouse.sources.files import VersionedJsonStore
from tickhouse.sources.warehouse import Warehouse

_RULE_LOG_SCHEMA = """checked_at timestamp, rule_name string, on_violation string,
               passed_rows long, failed_rows long, unknown_rows long"""


def overwrite_validated(
    warehouse: Warehouse, validated: ValidatedRows, name: str, comment: str
) -> DataFrame:
    """Overwrite a table with validated rows and append this refresh's counts to its rule log."""
    stored = warehouse.materialize_view(validated.rows, name, comment)
    _log_rule_counts(warehouse, validated, name)
    return stored


def append_validated(
    warehouse: Warehouse,
    validated: ValidatedRows,
    name: str,
    version: int,
    partition_by: str | None,
) -> None:
    """Append a batch of validated rows and log its rule counts, skipping replayed batches."""
    table = warehouse.stored(name)
    if not table.is_replay(version):
        table.append(validated.rows, version, partition_by)
        _log_rule_counts(warehouse, validated, name)


def rule_log(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table's passed and failed row counts per rule, for every refresh so far."""
    return warehouse.spark.read.schema(_RULE_LOG_SCHEMA).json(
        _rule_log_path(warehouse, name)
    )


def publish_valid_deliveries(
    warehouse: Warehouse,
    df: DataFrame,
    name: str,
    delivery_key: str,
    rules: Sequence[Rule],
) -> DataFrame:
    """Publish the deliveries with no rule violations and return a report on every delivery.

    ``delivery_key`` is the column that identifies a delivery. Validation finishes before any row is
    written, so a failed delivery is never partially visible and does not block the others.
    """
    results = warehouse.materialize_view(
        validate_deliveries(df, delivery_key, rules),
        f"{name}_verdicts",
        "Violations per delivery.",
    )
    is_valid = F.col("violation_count") == 0
    valid_rows = salted_join(
        df, results.filter(is_valid).select(delivery_key), [delivery_key], "left_semi"
    )
    target = warehouse.materialize_view(
        valid_rows.select(df.columns),
        name,
        "The rows of deliveries without any violation.",
    )
    return results.join(
        target.groupBy(delivery_key).count(), delivery_key, "left"
    ).select(
        *results.columns,
        F.when(is_valid, "published").otherwise("failed").alias("outcome"),
        F.zeroifnull("count").alias("published_rows"),
    )


def _log_rule_counts(warehouse: Warehouse, validated: ValidatedRows, name: str) -> None:
    log = VersionedJsonStore(warehouse.spark, _rule_log_path(warehouse, name))
    checked_at = dt.datetime.now(dt.timezone.utc).isoformat()
    log.write(
        log.count(),
        [counts | {"checked_at": checked_at} for counts in validated.counts()],
    )


def _rule_log_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.path(name)}/rule_log"
