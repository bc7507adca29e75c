"""Data quality rules: named conditions that warn, drop the row or fail the job on a violation."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickhouse.functions.columns import all_of, quoted

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should satisfy. Both false and null are violations."""

    name: str
    condition: str
    on_violation: str = WARN

    def __post_init__(self):
        if self.on_violation not in (WARN, DROP, FAIL):
            raise ValueError(f"rule {self.name}: unknown action {self.on_violation!r}")

    @property
    def passes(self) -> Column:
        return F.expr(self.condition).eqNullSafe(True)


@dataclass(frozen=True)
class ValidatedRows:
    """Rows with rules applied, and an observation that collects metrics as they are written."""

    rows: DataFrame
    observation: Observation

    def counts(self) -> list[dict]:
        """Return the input's :func:`expectation_metrics`. Call this after an action on ``rows``."""
        return json.loads(self.observation.get["outcomes"])


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> ValidatedRows:
    """Apply each rule's action, collecting metrics with an observation to avoid a second scan."""
    observation = Observation()
    # The observation also stops Spark from evaluating a FAIL rule before the filters within ``df``.
    observed = df.observe(
        observation, F.to_json(_aggregate_rule_counts(rules)).alias("outcomes")
    )
    assertions = [_assert_rule(rule) for rule in rules if rule.on_violation == FAIL]
    passes_drop_rules = all_of(
        rule.passes for rule in rules if rule.on_violation == DROP
    )
    return ValidatedRows(
        observed.filter(F.when(all_of(assertions), passes_drop_rules)), observation
    )


def expect_warn(df: DataFrame, conditions: Mapping[str, str]) -> ValidatedRows:
    """Keep every row, and list the conditions it violates in ``broken_rules``."""
    rules = _build_rules(conditions, WARN)
    return apply_rules(df.withColumn("broken_rules", broken_rules(rules)), rules)


def expect_drop(df: DataFrame, conditions: Mapping[str, str]) -> ValidatedRows:
    """Drop rows that violate any condition."""
    return apply_rules(df, _build_rules(conditions, DROP))


def expect_fail(df: DataFrame, conditions: Mapping[str, str]) -> ValidatedRows:
    """Make any action on the result fail at the first row that violates a condition."""
    return apply_rules(df, _build_rules(conditions, FAIL))


def downgrade_fail_to_drop(rules: Iterable[Rule]) -> list[Rule]:
    """Convert FAIL rules to DROP, so invalid rows are counted and dropped without failing the job."""
    return [
        replace(rule, on_violation=DROP) if rule.on_violation == FAIL else rule
        for rule in rules
    ]


def broken_rules(rules: Iterable[Rule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or null if there are none."""
    names = F.concat_ws(",", *(F.when(~rule.passes, rule.name) for rule in rules))
    return F.nullif(names, F.lit(""))


def expectation_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that pass and fail each rule, in one scan and without enforcing the rules.

    ``unknown_rows`` is the subset of ``failed_rows`` for which the condition is null.
    """
    return df.agg(_aggregate_rule_counts(rules).alias("outcomes")).select(
        F.inline("outcomes")
    )


def validate_deliveries(
    df: DataFrame, delivery_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Count total rows and rows that violate any rule, grouped by ``delivery_col``."""
    has_violation = ~all_of(rule.passes for rule in rules)
    return df.groupBy(delivery_col).agg(
        F.count("*").alias("row_count"),
        F.count_if(has_violation).alias("violation_count"),
    )


def check_not_null(model: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count nulls in ``columns`` (all by default) in one scan. A column passes if it has none."""
    null_metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("model_rows"),
            F.count_if(F.isnull(quoted(name))).alias("null_rows"),
        )
        for name in columns or model.columns
    ]
    return (
        model.agg(F.array(*null_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("passed", F.col("null_rows") == 0)
    )


def _build_rules(conditions: Mapping[str, str], action: str) -> list[Rule]:
    return [Rule(name, condition, action) for name, condition in conditions.items()]


def _assert_rule(rule: Rule) -> Column:
    message = f"a row breaks the rule {rule.name}: {rule.condition}"
    return F.when(rule.passes, True).otherwise(F.raise_error(message))


def _aggregate_rule_counts(rules: Sequence[Rule]) -> Column:
    """Build an aggregate expression that returns one struct of counts per rule."""

    def build_rule_metrics(rule: Rule) -> Column:
        row_count = F.count("*")
        passed_count = F.count(F.when(rule.passes, 1))
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.on_violation).alias("on_violation"),
            passed_count.alias("passed_rows"),
            (row_count - passed_count).alias("failed_rows"),
            (row_count - F.count(F.expr(rule.condition))).alias("unknown_rows"),
        )

    return F.array(*map(build_rule_metrics, rules))
