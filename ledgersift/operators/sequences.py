"""Skew-tolerant ``lag`` for finding the previous transaction on accounts of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    max_by,
    shiftright,
    struct,
    when,
)

from ledgersift import scratch
from ledgersift.operators.joins import Lookup, lookup_join

CHUNK_BITS = 17

_ID_BITS = 64


def with_previous_row(
    df: DataFrame,
    key: str,
    tie_breakers: Sequence[str],
    fields: Sequence[str],
    chunk_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Add a ``previous`` struct containing ``fields`` from the preceding row with the same key.

    Equivalent to ``lag`` ordered by step, row ID and ``tie_breakers``. Hot keys with more than ``2 ** chunk_bits``
    rows are split into chunks by step and by row ID ranges of that size. The first row of each chunk takes its
    value from the last row of the previous chunk.
    """
    order_by = ["step", "tx_rowid", *tie_breakers]
    value = struct(*fields)
    skew_flags = df.groupBy(key).agg((count("*") > 2**chunk_bits).alias("_is_busy"))
    hot_keys = Lookup(skew_flags.filter("_is_busy"), [key])
    if not hot_keys.row_count:
        return df.withColumn(
            "previous", lag(value).over(Window.partitionBy(key).orderBy(*order_by))
        )

    chunk_cols = {"_step": col("step"), "_ids": shiftright("tx_rowid", chunk_bits)}
    chunked = hot_keys.join(df, "left").withColumns(
        {name: when(col("_is_busy"), c) for name, c in chunk_cols.items()}
    )
    boundaries = (
        chunked.filter("_is_busy")
        .groupBy(key, *chunk_cols)
        .agg(max_by(value, struct(*order_by)).alias("_last"))
    )
    previous_values = _with_previous_chunk_value(
        scratch.checkpoint(boundaries).rows, key, _ID_BITS - chunk_bits
    ).drop("_last")
    lag_in_chunk = lag(value).over(
        Window.partitionBy(key, *chunk_cols).orderBy(*order_by)
    )
    joined = lookup_join(chunked, previous_values, [key, *chunk_cols], "left")
    return joined.select(
        *df.columns, coalesce(lag_in_chunk, "_handover").alias("previous")
    )


def _with_previous_chunk_value(
    boundaries: DataFrame, key: str, id_bits: int
) -> DataFrame:
    """Add the previous chunk's ``_last`` value to each chunk as ``_handover``.

    Sparse row IDs can produce a very large number of chunks in a high-volume hour, so the lag is hierarchical:
    first within each ID bucket, then over the buckets' last values per hour, then over the hours' last values per key.
    """
    id_bucket = shiftright("_ids", id_bits // 2)
    return _propagate_boundary_values(
        boundaries.withColumn("_near", id_bucket), [key, "_step", "_near", "_ids"]
    ).drop("_near")


def _propagate_boundary_values(
    boundaries: DataFrame, hierarchy_cols: list[str]
) -> DataFrame:
    *group_cols, order_col = hierarchy_cols
    lag_in_group = lag("_last").over(Window.partitionBy(*group_cols).orderBy(order_col))
    if len(group_cols) == 1:
        return boundaries.withColumn("_handover", lag_in_group)
    group_boundaries = boundaries.groupBy(*group_cols).agg(
        max_by("_last", order_col).alias("_last")
    )
    previous_values = _propagate_boundary_values(group_boundaries, group_cols).select(
        *group_cols, "_handover"
    )
    return boundaries.join(previous_values, group_cols).withColumn(
        "_handover", coalesce(lag_in_group, "_handover")
    )
