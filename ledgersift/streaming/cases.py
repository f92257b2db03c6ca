"""Streaming jobs that incrementally update signals, cases and the queue, handling late and duplicate rows.

There is no limit on how late a row or its duplicate may arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.steps import window_start
from ledgersift.operators import balance, queue
from ledgersift.operators.feed import find_case_openings
from ledgersift.operators.frames import union_by_name
from ledgersift.plans import stages
from ledgersift.plans.edits import (
    KeyedRows,
    replace_rows_by_key,
    expand_days_to_windows,
    append_and_return_new_rows,
    upsert,
)
from ledgersift.plans.maintenance import (
    accept_changes,
    recompute_affected_cases,
    correct_cases,
)
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Update, Warehouse
from ledgersift.streaming.runner import (
    Job,
    create_dedup_append_writer,
    create_warehouse_writer,
)


def balance_signals_job(
    feed: DataFrame, warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Job:
    """Append deduplicated balance signals from the feed to ``LIVE_SIGNALS``."""
    signals_df = balance.balance_signals(feed, settings, carry=["arrival_step"])
    return [create_dedup_append_writer(signals_df, warehouse, tables.LIVE_SIGNALS)]


def enriched_queue_job(
    feed: DataFrame, warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Job:
    """Append feed signals to new tables or those of a completed batch run, and incrementally update the queue.

    Only cases with new signals are reaggregated. A signal can only increase a case's score, so each day's queue
    can be rebuilt from just the previous queue and the updated cases.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        new_signals = append_and_return_new_rows(update, tables.SIGNALS, batch_df)
        if not new_signals.row_count:
            return
        affected_keys, cases_df = recompute_affected_cases(
            update, new_signals.rows, settings
        )
        updated_cases = KeyedRows(
            cases_df,
            tables.CASES,
            ["subject_entity_id", "start_step"],
            match_nulls=True,
        )
        if updated_cases.row_count:
            replace_rows_by_key(update, tables.CASES, updated_cases, updated_cases.rows)
            queue_df = update.read(tables.QUEUE, updated_cases.days)
            unchanged_df = updated_cases.renamed(start_step="day_start_step").join(
                queue_df, "left_anti"
            )
            merged_df = union_by_name(
                [
                    unchanged_df.drop("day_rank"),
                    queue.score_cases(updated_cases.rows, settings),
                ]
            )
            update.replace(
                tables.QUEUE, queue.daily_queue(merged_df, settings), updated_cases.days
            )
        stages.store_enriched_queue(
            update,
            settings,
            expand_days_to_windows(affected_keys.days, settings.day_steps),
        )

    output_tables = [tables.ENRICHED_QUEUE, tables.QUEUE, tables.CASES, tables.SIGNALS]
    return [
        create_warehouse_writer(
            balance.balance_signals(feed, settings),
            warehouse,
            output_tables,
            process_batch,
        )
    ]


def case_notices_job(
    feed: DataFrame, warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Job:
    """Upsert one notice per case into ``CASE_NOTICES``, recording the arrival hour at which it opened and why."""

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        new_df = append_and_return_new_rows(
            update, tables.NOTICE_SIGNALS, batch_df
        ).rows.withColumn("day_start_step", day)
        affected_keys = KeyedRows(
            new_df.select(queue.CASE_KEY).distinct(),
            tables.CASE_NOTICES,
            queue.CASE_KEY,
        )
        stored_df = update.read(
            tables.NOTICE_SIGNALS,
            expand_days_to_windows(affected_keys.days, settings.day_steps),
        )
        openings_df = find_case_openings(
            affected_keys.narrow(stored_df.withColumn("day_start_step", day)), settings
        )
        upsert(
            update,
            tables.CASE_NOTICES,
            affected_keys.join(openings_df, "left_semi"),
            queue.CASE_KEY,
        )

    day = window_start("step", settings.day_steps)
    signals_df = balance.balance_signals(feed, settings, carry=["arrival_step"])
    return [
        create_warehouse_writer(
            signals_df,
            warehouse,
            [tables.CASE_NOTICES, tables.NOTICE_SIGNALS],
            process_batch,
        )
    ]


def corrected_cases_job(
    corrections: DataFrame,
    warehouse: Warehouse,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> Job:
    """Apply corrections to the stored signals and cases, deleting cases that no longer satisfy the rule.

    The transaction log is not rewritten, which makes this much cheaper than ``plans.maintenance.merge_corrections``.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        correct_cases(
            update,
            accept_changes(update, batch_df, tables.APPLIED_SIGNAL_CHANGES),
            settings,
        )

    return [
        create_warehouse_writer(
            corrections,
            warehouse,
            [tables.APPLIED_SIGNAL_CHANGES, tables.INVALID_CHANGES],
            process_batch,
        )
    ]
