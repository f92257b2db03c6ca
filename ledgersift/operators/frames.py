"""Helpers for creating and unioning DataFrames."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def create_single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame from literals or column expressions, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_copartitioned(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Like ``union_by_name``, but preserves the partitioning of DataFrames that are co-partitioned by ``key``."""
    # Spark only recognizes that the partitioning matches if the key column is newly aliased in every input.
    key_alias = f"{key}_{uuid.uuid4().hex}"
    return union_by_name(
        df.withColumnRenamed(key, key_alias) for df in dfs
    ).withColumnRenamed(key_alias, key)
