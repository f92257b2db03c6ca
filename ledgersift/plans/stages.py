"""Pipeline stages from raw exports to the enriched queue.

Each stage writes within a warehouse update, so callers decide which stages commit together. Each logs and
returns its counts. If ``days`` is given, a stage rebuilds only those day partitions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit

from ledgersift import schemas, scratch
from ledgersift.functions.money import is_too_large_to_sum
from ledgersift.operators import balance, ingest, queue, reports, velocity
from ledgersift.plans.edits import expand_days_to_windows
from ledgersift.settings import DEFAULT_SETTINGS, STEPS_PER_DAY, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.exports import read_exports
from ledgersift.sources.warehouse import Days, Update

log = logging.getLogger(__name__)

Counts = dict[str, int]


class DuplicateCaseError(RuntimeError):
    """The enriched queue was not published because it contains duplicate cases."""


def to_stored_schema(transactions: DataFrame) -> DataFrame:
    """Conform transactions to the stored table's schema, filling missing columns with nulls."""
    missing_fields = [
        field
        for field in schemas.STORED_TRANSACTIONS
        if field.name not in transactions.columns
    ]
    conformed = transactions.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    return conformed.select(schemas.STORED_TRANSACTIONS.names)


def store_transactions(update: Update, transactions: DataFrame) -> Counts:
    """Overwrite the transaction table and clear the log of previously applied corrections.

    Any amounts too large to include in totals are counted as ``unsummable_amounts``.
    """
    update.clear(tables.APPLIED_CHANGES)
    update.clear(tables.TRANSACTIONS)
    oversized_count = count_if(is_too_large_to_sum("amount"))
    result = update.append(
        tables.TRANSACTIONS,
        to_stored_schema(transactions),
        unsummable_amounts=oversized_count,
    )
    return _log_counts(
        tx_rows=result.row_count,
        **{name: count for name, count in result.metrics.items() if count},
    )


def load_exports(update: Update, folder: str, allow_empty: bool = False) -> Counts:
    """Overwrite the transaction and quarantine tables from the CSV exports in ``folder``.

    An empty folder raises an error unless ``allow_empty`` is set, since loading it would truncate the table.
    """
    lines = read_exports(update.spark, folder)
    if not allow_empty and lines.isEmpty():
        raise FileNotFoundError(f"No CSV exports to load: {folder} is empty.")
    with scratch.discarding_spools(update.spark):
        transactions, rejected = ingest.ingest_exports(lines)
        counts = store_transactions(update, transactions)
        return counts | _log_counts(
            rejected_lines=update.replace(tables.REJECTED_LINES, rejected).row_count
        )


def store_velocity_alerts(
    update: Update,
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    days: Days | None = None,
) -> Counts:
    """Overwrite the velocity alerts, even if no alerts fire."""
    alerts = velocity.velocity_alerts(transactions, settings)
    return _log_counts(
        velocity_alerts=update.replace(tables.VELOCITY_ALERTS, alerts, days).row_count
    )


def store_signals(
    update: Update,
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    days: Days | None = None,
) -> Counts:
    """Overwrite the balance signals."""
    signals = balance.balance_signals(transactions, settings)
    return _log_counts(signals=update.replace(tables.SIGNALS, signals, days).row_count)


def store_cases(
    update: Update, settings: RuleSettings = DEFAULT_SETTINGS, days: Days | None = None
) -> Counts:
    """Rebuild the cases from the stored signals."""
    signals = update.read(
        tables.SIGNALS, expand_days_to_windows(days, settings.day_steps)
    )
    return _log_counts(
        cases=update.replace(
            tables.CASES, balance.balance_cases(signals, settings), days
        ).row_count
    )


def store_queue(
    update: Update, settings: RuleSettings = DEFAULT_SETTINGS, days: Days | None = None
) -> Counts:
    """Rebuild the queue from the stored cases."""
    result = update.replace(
        tables.QUEUE, queue.daily_queue(update.read(tables.CASES, days), settings), days
    )
    if settings.day_steps >= STEPS_PER_DAY:
        queue_days = len(result.days - {None})
    else:
        queue_days = reports.compute_queue_coverage(
            update.read(tables.QUEUE, days)
        ).first()["queue_days"]
    return _log_counts(queued_cases=result.row_count, queue_days=queue_days)


def store_enriched_queue(
    update: Update, settings: RuleSettings = DEFAULT_SETTINGS, days: Days | None = None
) -> Counts:
    """Rebuild the enriched queue from the stored queue and signals, and fail if it contains duplicate cases."""
    signals = update.read(
        tables.SIGNALS, expand_days_to_windows(days, settings.day_steps)
    )
    enriched = queue.enrich_queue(
        update.read(tables.QUEUE, days), signals, settings, is_stored=True
    )
    result = update.replace(tables.ENRICHED_QUEUE, enriched, days)
    duplicate_count = reports.find_duplicate_cases(
        update.read(tables.ENRICHED_QUEUE, days)
    ).count()
    if duplicate_count:
        raise DuplicateCaseError(
            f"{duplicate_count} cases occur more than once in the enriched queue."
        )
    return _log_counts(
        enriched_cases=result.row_count, duplicate_case_days=duplicate_count
    )


def refresh_queue(
    update: Update, signal_days: Days, settings: RuleSettings = DEFAULT_SETTINGS
) -> Counts:
    """Rebuild the cases, queue and enriched queue for the days whose stored signals changed."""
    days = expand_days_to_windows(signal_days, settings.day_steps)
    counts: Counts = {}
    for stage in (store_cases, store_queue, store_enriched_queue):
        counts |= stage(update, settings, days)
    return counts


def _log_counts(**counts: int) -> Counts:
    log.info("stored %s", counts)
    return counts
