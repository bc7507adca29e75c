"""Small helpers for naming and comparing columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; return a true literal if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def null_safe_join_condition(left: str, right: str, keys: Iterable[str]) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return all_of(
        F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in keys
    )


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions as named columns that Spark evaluates once per row.

    Predicate pushdown copies a projected expression into every downstream filter that references
    it. Spark cannot do that with generator output, so the values are wrapped in a one-row
    ``inline``.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
