"""Publishing and retention: tables for downstream tools, the archive and the audit trail of corrections."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgersift import schemas
from ledgersift.functions import rules
from ledgersift.functions.nulls import coalesce_false
from ledgersift.functions.steps import window_start
from ledgersift.operators import changes
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import IdRangeLookup, Lookup
from ledgersift.operators.queue import CASE_KEY
from ledgersift.plans.edits import KeyedRows, replace_rows_by_key
from ledgersift.plans.full_run import read_last_settings
from ledgersift.plans.stages import Counts
from ledgersift.settings import DEFAULT_SETTINGS, STEPS_PER_DAY, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.published import PublishedTables
from ledgersift.sources.warehouse import Warehouse

ARCHIVE_CUTOFF = 16 * STEPS_PER_DAY

# Pipeline output tables, each paired with a copy under the name that dashboards and review tools use.
PUBLISHED_TABLES = [
    (table, dataclasses.replace(table, name=name))
    for table, name in (
        (tables.TRANSACTIONS, "transactions"),
        (tables.VELOCITY_ALERTS, "alerts_velocity_out"),
        (tables.SIGNALS, "signals_balance_anomaly"),
        (tables.CASES, "alerts_balance_anomaly"),
        (tables.QUEUE, "queue_balance_anomaly"),
        (tables.ENRICHED_QUEUE, "queue_balance_anomaly_enriched"),
    )
]


def publish_results(warehouse: Warehouse, target: PublishedTables) -> Counts:
    """Overwrite the six published tables from the latest warehouse snapshot."""
    snapshot = warehouse.snapshot()
    return target.publish(
        [(published, snapshot.read(source)) for source, published in PUBLISHED_TABLES]
    )


def archive_aged(
    warehouse: Warehouse,
    cutoff: int = ARCHIVE_CUTOFF,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> Counts:
    """Archive transactions before step ``cutoff``, except outgoing ones matching a queued case's account and day.

    Drill-downs need only the retained rows, so their results are unchanged. Both tables are updated in one commit,
    and later partitions are untouched. See ``Warehouse.free_replaced`` for how replaced partitions are cleaned up.
    """
    with warehouse.update() as update:
        update.create(tables.ARCHIVE)
        days = {
            day
            for day in update.days(tables.TRANSACTIONS)
            if day is not None and _partition_min_step(day) < cutoff
        }
        cases = (
            update.read(tables.QUEUE)
            .select(*CASE_KEY, lit(True))
            .toDF("nameorig", "case_day", "is_queued")
        )
        candidates = update.read(tables.TRANSACTIONS, days).withColumn(
            "case_day", window_start("step", settings.day_steps)
        )
        candidates = Lookup(cases, ["nameorig", "case_day"], match_nulls=True).join(
            candidates, "left"
        )
        should_archive = _is_aged(cutoff) & ~coalesce_false(
            rules.is_outgoing(settings) & col("is_queued")
        )
        archived = update.append(tables.ARCHIVE, candidates.filter(should_archive))
        if archived.row_count:
            retained = candidates.filter(
                ~should_archive & tables.TRANSACTIONS.day().isin(*archived.days)
            )
            update.append(tables.TRANSACTIONS, retained, dropping_days=archived.days)
    warehouse.free_replaced()
    return {"archived": archived.row_count}


def read_retention_states(
    warehouse: Warehouse, cutoff: int = ARCHIVE_CUTOFF
) -> DataFrame:
    """Read active and archived transactions with their ``retention_state``: ``CURRENT``, ``HELD`` or ``ARCHIVED``."""
    snapshot = warehouse.snapshot()
    active_state = when(_is_aged(cutoff), "HELD").otherwise("CURRENT")
    return union_by_name(
        snapshot.read(table).select(
            *schemas.TRANSACTIONS.names, state.alias("retention_state")
        )
        for table, state in (
            (tables.TRANSACTIONS, active_state),
            (tables.ARCHIVE, lit("ARCHIVED")),
        )
    )


def record_versions(
    warehouse: Warehouse, corrections: DataFrame, originals: DataFrame | None = None
) -> Counts:
    """Add new valid changes to the audit trail, regardless of arrival order or batching.

    Versions are renumbered only for the affected transactions. A transaction's first version comes from
    ``originals``, which defaults to the transaction table, so record a batch before merging it into that table.
    """
    with warehouse.update() as update:
        update.create(tables.VERSIONS)
        valid_changes = corrections.filter(changes.is_valid_change())
        history = update.read(tables.VERSIONS)
        incoming = IdRangeLookup(
            valid_changes.dropDuplicates(["change_id"]), "change_id"
        )
        new_changes = IdRangeLookup(incoming.missing_from(history), "tx_rowid")
        if new_changes.row_count:
            if originals is None:
                originals = update.read(tables.TRANSACTIONS).filter(
                    col("last_change_id").isNull()
                )
            tx_ids = IdRangeLookup(
                new_changes.rows.select("tx_rowid").distinct(), "tx_rowid"
            )
            existing = KeyedRows(
                tx_ids.join(tx_ids.within_range(history), "left_semi"),
                tables.VERSIONS,
                ["tx_rowid"],
            )
            initial_versions = existing.select().join(
                tx_ids.join(tx_ids.within_range(originals), "left_semi"), "left_anti"
            )
            versions = union_by_name(
                [
                    initial_versions.withColumn("change_kind", lit(changes.ORIGINAL)),
                    existing.rows,
                    new_changes.rows,
                ]
            )
            replace_rows_by_key(
                update,
                tables.VERSIONS,
                existing,
                changes.build_version_history(versions, read_last_settings(warehouse)),
            )
    return {"recorded_changes": new_changes.row_count}


def _is_aged(cutoff: int) -> Column:
    return coalesce_false(col("step") < cutoff)


def _partition_min_step(day: int) -> int:
    """Return a partition's minimum step. Steps truncate toward zero, so days <= 0 include steps before their start."""
    return day if day > 0 else day - STEPS_PER_DAY + 1
