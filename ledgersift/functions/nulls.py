"""Null-handling helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def coalesce_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))
