"""Streaming jobs that detect bursts, cash-outs, new counterparties and watchlist activity in the live feed.

A later row can change the result for an earlier one, so these jobs persist the state they need and rerun the
batch operator on the subset that a micro-batch may have affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    struct,
    unix_micros,
    when,
)

from ledgersift import schemas, scratch
from ledgersift.functions import rules
from ledgersift.functions.nulls import coalesce_zero, all_not_null
from ledgersift.operators import bursts, patterns, velocity
from ledgersift.operators.feed import is_on_time
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import Lookup
from ledgersift.operators.patterns import PAIR_KEY
from ledgersift.plans.edits import (
    KeyedRows,
    expand_days_by_steps,
    unpack_partition_days,
    collect_partition_days,
    replace_rows_by_key,
    replace_subject_rows,
    append_and_return_new_rows,
)
from ledgersift.settings import DEFAULT_SETTINGS, STEPS_PER_DAY, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.inputs import stream_parquet
from ledgersift.sources.warehouse import Update, Warehouse
from ledgersift.streaming.runner import (
    Job,
    create_dedup_append_writer,
    create_warehouse_writer,
)

_SUBJECT = "subject_entity_id"
_NOVELTY_READ_AT_KEY = "novelty_read_at"


def outgoing_bursts_job(
    feed: DataFrame, warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Job:
    """Maintain one row per burst in ``LIVE_BURSTS``, extending and merging bursts as on-time rows fill the gaps."""
    outgoing_df = feed.filter(
        is_on_time() & rules.is_outgoing(settings) & all_not_null("nameorig")
    )
    outgoing_df = outgoing_df.select("arrival_step", *schemas.FEED_PAYMENTS.names)
    target_tables = [tables.LIVE_BURSTS, tables.BURST_SEGMENTS, tables.BURST_IDS]
    return [
        create_warehouse_writer(
            outgoing_df,
            warehouse,
            target_tables,
            lambda update, batch_df: _extend_bursts(update, batch_df, settings),
        )
    ]


def transfer_cash_out_job(
    feed: DataFrame, warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Job:
    """Maintain one match per cash-out in ``LIVE_CASH_OUTS``, whether it or its transfer arrives first."""

    def match_cash_outs(update: Update, batch_df: DataFrame) -> None:
        inserted = append_and_return_new_rows(
            update,
            tables.CASH_OUT_ROWS,
            batch_df,
            days=collect_partition_days(tables.CASH_OUT_ROWS),
        )
        if affected_days := expand_days_by_steps(
            unpack_partition_days(inserted.metrics["days"]), 0, patterns.CASH_OUT_SPAN
        ):
            subjects = Lookup(inserted.rows.select(subject_col).distinct(), [_SUBJECT])
            stored_df = update.read(
                tables.CASH_OUT_ROWS,
                expand_days_by_steps(affected_days, patterns.CASH_OUT_SPAN, 0),
            )
            matches_df = patterns.find_cash_outs_after_transfer(
                subjects.join(stored_df.select("*", subject_col), "left_semi"), settings
            )
            affected_matches_df = matches_df.filter(
                tables.LIVE_CASH_OUTS.day().isin(affected_days)
            )
            replace_subject_rows(
                update,
                tables.LIVE_CASH_OUTS,
                subjects,
                affected_days,
                affected_matches_df,
            )

    subject_col = (
        when(patterns.is_cash_out(), col("nameorig"))
        .otherwise(col("namedest"))
        .alias(_SUBJECT)
    )
    is_candidate = is_on_time() & (
        patterns.is_cash_out() | patterns.is_large_transfer(settings)
    )
    payments_df = feed.filter(is_candidate).select(schemas.FEED_PAYMENTS.names)
    return [
        create_warehouse_writer(
            payments_df,
            warehouse,
            [tables.LIVE_CASH_OUTS, tables.CASH_OUT_ROWS],
            match_cash_outs,
        )
    ]


def counterparty_novelty_job(
    feed: DataFrame,
    warehouse: Warehouse,
    settings: RuleSettings = DEFAULT_SETTINGS,
    history: DataFrame | None = None,
) -> Job:
    """Maintain in ``LIVE_NOVELTY_SIGNALS`` the first payment to arrive for each sender-receiver pair not in ``history``.

    Pairs are held in Spark's state store, so a batch looks up only its own keys. The first batch seeds the state
    from ``history`` (by default the stored transaction table), whose pairs are treated as having arrived first.
    """
    if not warehouse.snapshot().has(tables.LOGGED_PAIRS):
        outgoing_history_df = velocity.filter_outgoing(
            warehouse.read(tables.TRANSACTIONS) if history is None else history,
            settings,
        )
        warehouse.replace(
            tables.LOGGED_PAIRS,
            outgoing_history_df.filter(all_not_null(*PAIR_KEY))
            .select(PAIR_KEY)
            .distinct(),
        )
    seed_paths = warehouse.snapshot().paths(tables.LOGGED_PAIRS)
    seed_streams = [
        stream_parquet(warehouse.spark, path, schemas.PAIRS) for path in seed_paths
    ]
    payments_df = (
        velocity.filter_outgoing(feed, settings)
        .filter(all_not_null(*PAIR_KEY))
        .select(schemas.LIVE_NOVELTY_SIGNALS.names)
    )
    pairs = (
        union_by_name([payments_df, *seed_streams])
        .withColumn("read_at", unix_micros(current_timestamp()))
        .groupBy(PAIR_KEY)
        .agg(
            F.min(
                struct("arrival_step", "tx_rowid", "read_at", "step", "type", "amount")
            ).alias("first"),
            collect_set(tables.LIVE_NOVELTY_SIGNALS.day()).alias("arrival_days"),
            F.max("read_at").alias("last_read_at"),
        )
    )
    return [
        create_warehouse_writer(
            pairs, warehouse, [tables.LIVE_NOVELTY_SIGNALS], _flag_new_pairs, "update"
        )
    ]


def queued_subject_watch_job(
    feed: DataFrame, warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> Job:
    """Append payments sent by recently queued accounts to ``WATCH_MATCHES``, using the queue as of job start."""
    matches_df = patterns.get_queued_subject_activity(
        feed, warehouse.read(tables.QUEUE), settings
    )
    return [create_dedup_append_writer(matches_df, warehouse, tables.WATCH_MATCHES)]


def _flag_new_pairs(update: Update, pairs: DataFrame) -> None:
    """Upsert this batch's first payment for each new pair, replacing any stored payment with a later arrival.

    The ``read_at`` high-water mark is only an optimization that skips lookups of rows stored by earlier batches.
    It is ignored unless it has advanced.
    """
    table = tables.LIVE_NOVELTY_SIGNALS
    high_water_mark = update.notes.get(_NOVELTY_READ_AT_KEY, 0)
    new_pairs_df = (
        pairs.select("*", "first.*").drop("first").filter(all_not_null("tx_rowid"))
    )
    first_payments_df, _, metrics = scratch.checkpoint(
        new_pairs_df, now=coalesce_zero(F.max("last_read_at"))
    )
    if metrics["now"] > high_water_mark:
        first_payments_df, update.notes[_NOVELTY_READ_AT_KEY] = (
            first_payments_df.filter(col("read_at") > high_water_mark),
            metrics["now"],
        )
    affected_days = {
        day
        for (day,) in first_payments_df.select(explode("arrival_days"))
        .distinct()
        .collect()
    }
    incoming = Lookup(first_payments_df, PAIR_KEY)
    superseded = KeyedRows(
        incoming.select().join(update.read(table, affected_days), "left_semi"),
        table,
        PAIR_KEY,
    )
    replace_rows_by_key(update, table, superseded, incoming.rows)


def _extend_bursts(update: Update, batch_df: DataFrame, settings: RuleSettings) -> None:
    """Merge the batch into its senders' stored runs that end recently enough to be within the maximum gap.

    Runs are partitioned by their last step, so a continuously active run moves to the latest partition and
    earlier partitions are not rescanned.
    """
    inserted = append_and_return_new_rows(
        update, tables.BURST_IDS, batch_df, earliest=F.min("step")
    )
    if not inserted.row_count:
        return
    min_end_step = inserted.metrics["earliest"] - bursts.MAX_GAP
    new_runs_df = bursts.to_partial_runs(inserted.rows, settings)
    affected_days = {
        day
        for day in update.days(tables.BURST_SEGMENTS)
        if day + STEPS_PER_DAY > min_end_step
    }
    senders = Lookup(new_runs_df.select(_SUBJECT).distinct(), [_SUBJECT])
    partial_runs_df = senders.join(
        update.read(tables.BURST_SEGMENTS, affected_days), "left_semi"
    ).unionByName(new_runs_df)
    merged_df = scratch.checkpoint(bursts.merge_partial_runs(partial_runs_df)).rows
    replace_subject_rows(
        update, tables.BURST_SEGMENTS, senders, affected_days, merged_df
    )
    replace_subject_rows(
        update,
        tables.LIVE_BURSTS,
        senders,
        affected_days,
        bursts.aggregate_bursts(merged_df, settings),
    )
