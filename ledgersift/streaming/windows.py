"""Streaming jobs that apply the velocity and balance rules over event-time windows of the live feed.

Only on-time rows are aggregated; the rest go to a side table. There is no watermark: timeliness depends only on a
row's own columns, not on processing time. Each batch adds its partial aggregates to the stored ones, so open windows
appear in the output, Spark holds no state, and a batch reads only the day partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import rules
from ledgersift.operators import balance, velocity
from ledgersift.operators.feed import is_on_time
from ledgersift.operators.queue import CASE_MEASURES
from ledgersift.plans.edits import (
    append_partial_aggregates,
    append_and_return_new_rows,
    upsert,
)
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Update, Warehouse
from ledgersift.streaming.runner import (
    Job,
    create_dedup_append_writer,
    create_warehouse_writer,
)

_WINDOW_KEY = ["subject_entity_id", "start_step"]


def velocity_alerts_job(
    feed: DataFrame, warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Job:
    """Maintain one row per velocity alert in ``LIVE_VELOCITY_ALERTS``, with its running count."""

    def upsert_alerts(update: Update, batch_df: DataFrame) -> None:
        counts_df = velocity.count_outgoing_per_window(
            append_and_return_new_rows(update, tables.VELOCITY_IDS, batch_df).rows,
            settings,
        )
        grouped_counts = append_partial_aggregates(
            update, tables.VELOCITY_AGGREGATES, counts_df, _WINDOW_KEY
        )
        alerts_df = velocity.build_alerts_from_counts(
            grouped_counts.agg(F.sum("out_tx_count").alias("out_tx_count")), settings
        )
        upsert(update, tables.LIVE_VELOCITY_ALERTS, alerts_df, _WINDOW_KEY)

    outgoing_df = feed.filter(is_on_time() & rules.is_outgoing(settings))
    outgoing_df = outgoing_df.select(
        *tables.VELOCITY_IDS.schema.names, "type", "nameorig"
    )
    target_tables = [
        tables.LIVE_VELOCITY_ALERTS,
        tables.VELOCITY_AGGREGATES,
        tables.VELOCITY_IDS,
    ]
    return [
        create_warehouse_writer(outgoing_df, warehouse, target_tables, upsert_alerts),
        create_dedup_append_writer(
            feed.filter(~is_on_time()), warehouse, tables.UNTIMELY_FOR_VELOCITY
        ),
    ]


def balance_cases_job(
    feed: DataFrame, warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Job:
    """Maintain one row per balance case in ``LIVE_CASES``. Signals are additive, so a case is never retracted."""

    def upsert_cases(update: Update, batch_df: DataFrame) -> None:
        new_signals_df = append_and_return_new_rows(
            update, tables.CASE_IDS, batch_df
        ).rows
        partial_aggregates_df = balance.aggregate_daily_signals(
            new_signals_df, settings, last_arrival_step=F.max("arrival_step")
        )
        totals_df = append_partial_aggregates(
            update, tables.CASE_AGGREGATES, partial_aggregates_df, _WINDOW_KEY
        ).agg(
            *[F.sum(name).alias(name) for name in CASE_MEASURES],
            *[
                F.max(name).alias(name)
                for name in ("end_step", "max_drain_ratio", "last_arrival_step")
            ],
        )
        upsert(
            update,
            tables.LIVE_CASES,
            totals_df.filter(rules.is_case(settings)),
            _WINDOW_KEY,
        )

    signals_df = balance.balance_signals(
        feed.filter(is_on_time()), settings, carry=["arrival_step"]
    )
    signals_df = signals_df.drop("type", "namedest", "oldbalanceorg", "newbalanceorig")
    return [
        create_warehouse_writer(
            signals_df,
            warehouse,
            [tables.LIVE_CASES, tables.CASE_AGGREGATES, tables.CASE_IDS],
            upsert_cases,
        ),
        create_dedup_append_writer(
            feed.filter(~is_on_time()), warehouse, tables.UNTIMELY_FOR_CASES
        ),
    ]
