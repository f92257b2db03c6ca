"""Built-in queries over a ledger directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries use the default settings. Intermediate tables are written to a new warehouse in the shared checkpoint
directory; to keep them, run the same jobs from ``ledgersift.plans`` or ``ledgersift.streaming`` against your
own warehouse. Exact totals are returned as doubles.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.money import cast_money_to_double
from ledgersift.sources.warehouse import Table, Warehouse

Query = Callable[[SparkSession, str], DataFrame]


def query(function: Query) -> Query:
    """Mark a function as a built-in query and cast the exact totals in its result to doubles."""

    @functools.wraps(function)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return cast_money_to_double(function(spark, data_dir))

    wrapper.is_query = True
    return wrapper


def stored(table: Table, df: DataFrame) -> DataFrame:
    """Write a DataFrame to a table in a new scratch warehouse and read it back."""
    warehouse = Warehouse.in_scratch(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse.read(table)
