"""Build the edges of the transfer network from transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from ledgersift.functions.nulls import all_not_null
from ledgersift.settings import TRANSFER


def build_transfer_edges(
    transactions: DataFrame, sender_column: str = "nameorig", carry: Sequence[str] = ()
) -> DataFrame:
    """Return positive-amount transfers between non-null accounts as ``src``, ``dst``, ``step`` and ``amount``.

    ``carry`` lists additional columns to keep.
    """
    transfers = transactions.filter(
        (col("type") == TRANSFER)
        & (col("amount") > 0)
        & all_not_null(sender_column, "namedest")
    )
    return transfers.select(
        col(sender_column).alias("src"),
        col("namedest").alias("dst"),
        "step",
        "amount",
        *carry,
    )


def build_non_self_transfer_edges(
    transactions: DataFrame, sender_column: str = "nameorig", carry: Sequence[str] = ()
) -> DataFrame:
    """Return the edges from ``build_transfer_edges``, excluding self-transfers."""
    return build_transfer_edges(transactions, sender_column, carry).filter(
        col("src") != col("dst")
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``is_reversed`` marking the reversed copy."""
    is_reversed = col("is_reversed")
    return edges.withColumn("is_reversed", explode(lit([False, True]))).withColumns(
        {
            "src": when(is_reversed, col("dst")).otherwise(col("src")),
            "dst": when(is_reversed, col("src")).otherwise(col("dst")),
        }
    )
