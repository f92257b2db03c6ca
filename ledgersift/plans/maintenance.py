"""Incremental updates to the stored tables. Each job is idempotent and runs in a single commit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, when

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.steps import window_start
from ledgersift.operators import changes
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import IdRangeLookup
from ledgersift.plans import stages
from ledgersift.plans.edits import (
    KeyedRows,
    append_new_rows,
    replace_rows_by_key,
    expand_days_to_windows,
)
from ledgersift.plans.stages import Counts
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Days, Table, Update, Warehouse

log = logging.getLogger(__name__)

_REFRESHED_DAYS_KEY = "refreshed_days"


def add_transactions(
    warehouse: Warehouse, incoming: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> Counts:
    """Append new transactions and rebuild only the affected day partitions of downstream tables."""
    with warehouse.update() as update:
        known_ids = IdRangeLookup(
            incoming.select("tx_rowid").distinct(), "tx_rowid"
        ).narrow(_read_known_ids(update))
        new_batch = scratch.checkpoint(
            stages.to_stored_schema(incoming)
            .dropDuplicates(["tx_rowid"])
            .join(known_ids, "tx_rowid", "left_anti"),
            case_days=collect_set(
                when(
                    rules.is_signal(settings), window_start("step", settings.day_steps)
                )
            ),
        )
        if new_batch.row_count:
            _refresh_velocity_alerts(
                update,
                update.append(tables.TRANSACTIONS, new_batch.rows).days,
                settings,
            )
            signal_days = append_new_rows(
                update, tables.SIGNALS, balance_signals(new_batch.rows, settings)
            ).days
            stages.refresh_queue(update, signal_days, settings)
            update.notes[_REFRESHED_DAYS_KEY] = sorted(new_batch.metrics["case_days"])
    counts = {
        "added": new_batch.row_count,
        "refreshed_days": len(new_batch.metrics["case_days"]),
    }
    log.info("new transactions: %s", counts)
    return counts


def read_refreshed_queue(warehouse: Warehouse) -> DataFrame:
    """Read the enriched queue, flagging the days that received new signals when transactions were last added."""
    snapshot = warehouse.snapshot()
    is_refreshed = col("day_start_step").isin(
        snapshot.notes.get(_REFRESHED_DAYS_KEY, [])
    )
    return snapshot.read(tables.ENRICHED_QUEUE).withColumn(
        "day_refreshed", is_refreshed
    )


def merge_corrections(
    warehouse: Warehouse,
    corrections: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> Counts:
    """Merge upserts and deletes into the stored transactions, regardless of arrival order or batching.

    Only partitions with replaced or deleted rows are rewritten. Existing rule outputs are updated in the same commit.
    """
    with warehouse.update() as update:
        accepted = accept_changes(update, corrections, tables.APPLIED_CHANGES)
        stored_ids = accepted.within_range(update.read(tables.TRANSACTIONS)).select(
            "tx_rowid", "step"
        )
        stale = KeyedRows(
            accepted.select("change_kind").join(stored_ids),
            tables.TRANSACTIONS,
            ["tx_rowid"],
        )
        days = replace_rows_by_key(
            update,
            tables.TRANSACTIONS,
            stale,
            stages.to_stored_schema(changes.get_upserted_rows(accepted.rows)),
        )
        if update.has(tables.VELOCITY_ALERTS):
            _refresh_velocity_alerts(update, days, settings)
        if update.has(tables.CASES):
            correct_cases(update, accepted, settings)
    replaced_count = stale.rows.filter(col("change_kind") == changes.UPSERT).count()
    added_count = accepted.metrics["upserts"] - replaced_count
    deleted_count = stale.row_count - replaced_count
    counts = {
        "added": added_count,
        "replaced": replaced_count,
        "deleted": deleted_count,
    }
    log.info("corrections: %s", counts)
    return counts


def accept_changes(
    update: Update, corrections: DataFrame, change_log: Table
) -> IdRangeLookup:
    """Record and return the latest change per ``tx_rowid`` if it is newer than any for that key in the change log.

    The change log retains entries for deleted rows, so a stale upsert cannot undo a later delete. Invalid changes
    are deduplicated and quarantined.
    """
    append_new_rows(
        update,
        tables.INVALID_CHANGES,
        corrections.filter(~changes.is_valid_change()),
        "change_id",
    )
    latest = changes.get_latest_changes(corrections)
    if update.days(change_log):
        incoming = IdRangeLookup(latest, "tx_rowid")
        applied = (
            incoming.narrow(update.read(change_log))
            .groupBy("tx_rowid")
            .agg(F.max("change_id").alias("applied_id"))
        )
        is_newer = col("applied_id").isNull() | (col("change_id") > col("applied_id"))
        latest = (
            incoming.rows.join(applied, "tx_rowid", "left")
            .filter(is_newer)
            .drop("applied_id")
        )
    accepted = IdRangeLookup(
        latest, "tx_rowid", upserts=count_if(col("change_kind") == changes.UPSERT)
    )
    update.append(change_log, accepted.rows.select("tx_rowid", "change_id"))
    return accepted


def correct_cases(
    update: Update, accepted: IdRangeLookup, settings: RuleSettings = DEFAULT_SETTINGS
) -> None:
    """Apply accepted changes to the stored signals and recompute only the cases whose signals changed.

    If a queue exists, the affected days are re-ranked.
    """
    stored_signals = accepted.within_range(update.read(tables.SIGNALS))
    stale_signals = KeyedRows(
        accepted.join(stored_signals, "left_semi"), tables.SIGNALS, ["tx_rowid"]
    )
    new_signals = balance_signals(changes.get_upserted_rows(accepted.rows), settings)
    if not replace_rows_by_key(update, tables.SIGNALS, stale_signals, new_signals):
        return
    affected_keys, cases = recompute_affected_cases(
        update, stale_signals.rows.unionByName(new_signals), settings
    )
    replace_rows_by_key(update, tables.CASES, affected_keys, cases)
    if update.has(tables.ENRICHED_QUEUE):
        days = expand_days_to_windows(affected_keys.days, settings.day_steps)
        stages.store_queue(update, settings, days)
        stages.store_enriched_queue(update, settings, days)


def recompute_affected_cases(
    update: Update, signals: DataFrame, settings: RuleSettings
) -> tuple[KeyedRows, DataFrame]:
    """Return the (subject, day) keys in ``signals`` and their cases, recomputed from all stored signals."""
    case_key = ["subject_entity_id", "start_step"]
    day_start = window_start("step", settings.day_steps)
    keys = signals.withColumn("start_step", day_start).select(case_key).distinct()
    affected_keys = KeyedRows(keys, tables.CASES, case_key, match_nulls=True)
    stored_signals = update.read(
        tables.SIGNALS, expand_days_to_windows(affected_keys.days, settings.day_steps)
    ).withColumn("start_step", day_start)
    return affected_keys, affected_keys.join(
        balance_cases(affected_keys.narrow(stored_signals), settings), "left_semi"
    )


def _read_known_ids(update: Update) -> DataFrame:
    """Read all transaction IDs, including deleted and archived ones, so late-arriving data cannot reinsert them."""
    history_tables = [
        table
        for table in (tables.APPLIED_CHANGES, tables.ARCHIVE)
        if update.days(table)
    ]
    return union_by_name(
        update.read(table).select("tx_rowid")
        for table in (tables.TRANSACTIONS, *history_tables)
    )


def _refresh_velocity_alerts(
    update: Update, changed_days: Days, settings: RuleSettings
) -> None:
    days = expand_days_to_windows(changed_days, settings.velocity_window)
    transactions = update.read(
        tables.TRANSACTIONS, expand_days_to_windows(days, settings.velocity_window)
    )
    stages.store_velocity_alerts(update, transactions, settings, days)
