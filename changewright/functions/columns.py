"""Helpers for referencing and comparing columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, lit, when

ColumnOrName = Column | str


def backquoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a column by exact name. Sidecar names may contain dots, which `F.col` would split."""
    return value if isinstance(value, Column) else col(backquoted(value))


def all_equal(left: Iterable[ColumnOrName], right: Iterable[ColumnOrName]) -> Column:
    """Compare two lists of columns pairwise using null-safe equality."""
    pairs = zip(left, right, strict=True)
    return reduce(
        operator.and_, (column(a).eqNullSafe(column(b)) for a, b in pairs), lit(True)
    )


def any_null(values: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.or_, (column(value).isNull() for value in values))


def matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the names whose condition is true, in input order.

    Unlike `array_compact`, `concat` keeps the conditions eligible for code generation.
    """
    empty = array().cast("array<string>")
    name_arrays = (
        when(cond, lit([name])).otherwise(empty) for name, cond in conditions
    )
    return concat(empty, *name_arrays)
