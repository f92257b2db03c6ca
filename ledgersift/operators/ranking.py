"""Skew-tolerant ranking within groups of any size. ``order_by`` must not produce ties within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from ledgersift import scratch
from ledgersift.operators.joins import lookup_join

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For small limits, Spark prunes each group before the shuffle. Above ``windowGroupLimitThreshold``, rows are
    numbered across range partitions instead, so a hot key is still never processed by a single task.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(df, keys, order_by, rank_col).filter(
            col(rank_col) <= limit
        )
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_n_overall(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered from 1 in a leading ``list_rank`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("list_rank"), "*")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without shuffling a whole group to one task.

    Rows are range-partitioned and sorted. A row's number is its position within the partition plus its group's
    row count in earlier partitions, so the window runs only over per-partition counts.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    index_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = scratch.checkpoint(sorted_df.withColumns(index_cols)).rows

    join_keys = [*keys, "_slice"]
    partition_stats = indexed.groupBy(join_keys).agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *join_keys, (cumulative_count - col("last_place")).alias("_shift")
    )
    with_offsets = lookup_join(indexed, offsets, join_keys, match_nulls=True)
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(rank_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows.

    Uses range partitions and per-partition offsets, like ``with_row_number``.
    """
    partitioned = scratch.checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    ).rows
    subtotals = partitioned.groupBy("_slice").agg(F.sum(value_col).alias("size"))
    offsets = subtotals.select(
        "_slice",
        (F.sum("size").over(Window.orderBy("_slice")) - col("size")).alias("_shift"),
    )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy("_slice").orderBy(*order_by)
    ) - col(value_col)
    with_offsets = lookup_join(partitioned, offsets, ["_slice"])
    return with_offsets.select(
        *df.columns, (col("_shift") + local_prefix_sum).alias(output_col)
    )
