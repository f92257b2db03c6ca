"""Column helpers that ensure expensive expressions are evaluated only once per row."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    transform,
)


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting any columns with the same names.

    The struct is passed through a generator (``explode``) so that downstream filters on its fields do not
    recompute it, while filters on other columns are still pushed down to the scan.
    """
    temp_col = temp_column_name("fields")
    exploded_df = df.withColumn(temp_col, explode(array(struct)))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def apply_preserving_columns(
    df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    changed: Collection[str] = (),
) -> DataFrame:
    """Apply ``transform_fn`` and return only the input columns, restoring the values of those not in ``changed``."""
    backup_col = temp_column_name("original")
    result_df = transform_fn(df.withColumn(backup_col, F.struct("*")))
    return result_df.select(
        [
            name if name in changed else col(backup_col)[name].alias(name)
            for name in df.columns
        ]
    )
