"""Row-level table updates that read and rewrite only the affected day partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql.functions import collect_set, struct

from ledgersift import scratch
from ledgersift.operators.joins import IdRangeLookup, Lookup
from ledgersift.settings import STEPS_PER_DAY
from ledgersift.sources.warehouse import Days, Table, Update, WriteResult

_VALID_STEP_RANGE = range(-(2**63), 2**63)
_SUBJECT_COLUMN = "subject_entity_id"


class KeyedRows(Lookup):
    """A lookup of a table's existing or incoming rows that tracks their partitions in ``days``."""

    def __init__(
        self,
        rows: DataFrame,
        table: Table,
        keys: Sequence[str],
        match_nulls: bool = False,
    ) -> None:
        super().__init__(rows, keys, match_nulls, days=collect_partition_days(table))
        self.days = unpack_partition_days(self.metrics["days"])


def collect_partition_days(table: Table) -> Column:
    """Collect the distinct partition days. The struct prevents ``collect_set`` from dropping the null day."""
    return collect_set(struct(table.day()))


def unpack_partition_days(day_structs: list[Row]) -> set[int | None]:
    """Convert the result of ``collect_partition_days`` to a set of days."""
    return {day for (day,) in day_structs}


def filter_new_rows(
    update: Update, table: Table, rows: DataFrame, key: str = "tx_rowid"
) -> DataFrame:
    """Return deduplicated rows whose key is not in the table. Rows with the same key must be identical."""
    deduplicated = rows.dropDuplicates([key])
    if not update.days(table):
        return deduplicated
    incoming = IdRangeLookup(deduplicated, key, days=collect_partition_days(table))
    return incoming.missing_from(
        update.read(table, unpack_partition_days(incoming.metrics["days"]))
    )


def append_new_rows(
    update: Update, table: Table, rows: DataFrame, key: str = "tx_rowid"
) -> WriteResult:
    """Append the result of ``filter_new_rows``, so redelivery is idempotent no matter how late it arrives."""
    return update.append(table, filter_new_rows(update, table, rows, key))


def append_and_return_new_rows(
    update: Update, table: Table, rows: DataFrame, **metrics: Column
) -> scratch.MaterializedResult:
    """Like ``append_new_rows``, but return the new rows with all input columns for downstream processing."""
    new_batch = scratch.checkpoint(filter_new_rows(update, table, rows), **metrics)
    if new_batch.row_count:
        update.append(table, new_batch.rows)
    return new_batch


def replace_rows_by_key(
    update: Update, table: Table, stale: KeyedRows, replacements: DataFrame
) -> Days:
    """Delete rows matching the keys in ``stale``, insert ``replacements`` and return the affected days."""
    retained = stale.join(update.read(table, stale.days), "left_anti")
    return (
        stale.days
        | update.append(
            table, replacements, dropping_days=stale.days, keeping=retained
        ).days
    )


def replace_subject_rows(
    update: Update, table: Table, subjects: Lookup, days: Days, replacements: DataFrame
) -> None:
    """Replace all rows for ``subjects`` in the given day partitions with ``replacements``."""
    existing = (
        subjects.join(update.read(table, days), "left_semi")
        .select(_SUBJECT_COLUMN, table.step_column)
        .distinct()
    )
    replace_rows_by_key(
        update, table, KeyedRows(existing, table, [_SUBJECT_COLUMN]), replacements
    )


def append_partial_aggregates(
    update: Update, table: Table, increments: DataFrame, keys: Sequence[str]
) -> GroupedData:
    """Append one partial aggregate per key and return all partial aggregates for those keys, grouped by key.

    The write is append-only, and a hot key gains only one row per call. The keys must determine a row's partition.
    """
    incoming = KeyedRows(
        increments.select(table.schema.names), table, keys, match_nulls=True
    )
    existing = incoming.select().join(update.read(table, incoming.days), "left_semi")
    update.append(table, incoming.rows)
    return incoming.rows.unionByName(existing).groupBy(*keys)


def upsert(update: Update, table: Table, rows: DataFrame, keys: Sequence[str]) -> Days:
    """Insert or replace rows using null-safe key matching. The keys must determine a row's partition."""
    incoming = KeyedRows(rows, table, keys, match_nulls=True)
    return (
        replace_rows_by_key(update, table, incoming, incoming.rows)
        if incoming.row_count
        else set()
    )


def expand_days_to_windows(days: Days | None, window_steps: int) -> Days | None:
    """Return the days that can share a tumbling window of ``window_steps`` with any of ``days``; None means all.

    Windows that divide a day evenly never span two days, except before step 0, where a window's bounds do not
    match the steps it contains.
    """
    if days is None:
        return None
    if STEPS_PER_DAY % window_steps:
        return expand_days_by_steps(days, window_steps, window_steps)
    expanded = expand_days_by_steps(
        [day for day in days if day is not None and day <= 0],
        window_steps,
        window_steps,
    )
    return {*days, *(day for day in expanded if day <= 0)}


def expand_days_by_steps(
    days: Days, steps_before: int, steps_after: int
) -> set[int | None]:
    """Return ``days`` plus all days within the given number of steps before and after them."""
    offsets = range(
        -math.ceil(steps_before / STEPS_PER_DAY),
        math.ceil(steps_after / STEPS_PER_DAY) + 1,
    )
    expanded = {
        None if day is None else day + offset * STEPS_PER_DAY
        for day in days
        for offset in offsets
    }
    return {day for day in expanded if day is None or day in _VALID_STEP_RANGE}
