"""Transaction log corrections: validation, deduplication, upserts and version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    col,
    desc,
    struct,
    when,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.nulls import coalesce_false, all_not_null
from ledgersift.operators.ranking import first_per_group, with_row_number
from ledgersift.schemas import CORRECTIONS, TRANSACTION_FIELDS, VERSIONS
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

ORIGINAL = "original"
UPSERT = "upsert"
DELETE = "delete"


def is_valid_change() -> Column:
    """Return whether a correction has a transaction ID and is an upsert or a delete. Never null."""
    return coalesce_false(
        all_not_null("tx_rowid") & col("change_kind").isin(UPSERT, DELETE)
    )


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the valid change with the highest ``change_id`` for each transaction."""
    return first_per_group(
        corrections.filter(is_valid_change()), ["tx_rowid"], [desc("change_id")]
    )


def get_upserted_rows(changes: DataFrame) -> DataFrame:
    """Return the upserted transactions, each with its change ID as ``last_change_id``."""
    upserts_df = changes.filter(col("change_kind") == UPSERT)
    return upserts_df.select(
        "tx_rowid", *TRANSACTION_FIELDS, col("change_id").alias("last_change_id")
    )


def build_version_history(
    records_df: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add a version number, changed columns and signal reason code to each transaction's original row and changes.

    Adjacent versions are self-joined on the version number, so a heavily changed transaction is spread across tasks.
    """
    field_values = {
        name: when(col("change_kind") != DELETE, col(name))
        for name in TRANSACTION_FIELDS
    }
    records_df = records_df.select(CORRECTIONS.names).withColumns(field_values)
    numbered_df = with_row_number(
        records_df, ["tx_rowid"], [asc_nulls_first("change_id")], "version_no"
    )
    versions_df = scratch.checkpoint(numbered_df).rows

    def shift_versions(offset: int, column: Column) -> DataFrame:
        return versions_df.select(
            "tx_rowid", (col("version_no") + offset).alias("version_no"), column
        )

    join_keys = ["tx_rowid", "version_no"]
    changed_cols = [
        when(all_not_null("before") & ~col(name).eqNullSafe(col("before")[name]), name)
        for name in sorted(TRANSACTION_FIELDS)
    ]
    return (
        versions_df.join(
            shift_versions(1, struct(*TRANSACTION_FIELDS).alias("before")),
            join_keys,
            "left",
        )
        .join(
            shift_versions(-1, col("change_id").alias("next_change_id")),
            join_keys,
            "left",
        )
        .withColumn("changed_columns", array_compact(array(*changed_cols)))
        .withColumn("reason_code", when(rules.is_signal(settings), rules.reason_code()))
        .select(VERSIONS.names)
    )
