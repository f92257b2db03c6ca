"""Burst detection: sessionize each sender's outgoing transactions into runs.

A *partial run* aggregates a sender's payments to one receiver during a run. Partials from separate runs can be
merged later, so a stream can extend a run incrementally without rereading its transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, try_subtract, when

from ledgersift.functions.money import round_to_cents
from ledgersift.functions.nulls import coalesce_zero, all_not_null
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.velocity import filter_outgoing
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

MAX_GAP = 2

_RUN_KEYS = ["subject_entity_id", "first_step", "last_step"]


def outgoing_bursts(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return each run of at least ``velocity_min_tx`` outgoing transactions with gaps of at most ``max_gap`` steps."""
    return aggregate_bursts(
        _with_run_bounds(
            to_partial_runs(transactions, settings), max_gap, settings.velocity_min_tx
        ),
        settings,
    )


def to_partial_runs(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each outgoing transaction to a single-transaction partial run."""
    outgoing_df = filter_outgoing(transactions, settings).filter(
        all_not_null("subject_entity_id", "step")
    )
    return outgoing_df.select(
        "subject_entity_id",
        col("step").alias("first_step"),
        col("step").alias("last_step"),
        "namedest",
        lit(1).alias("out_tx_count"),
        round_to_cents("amount").alias("total_amount"),
    )


def merge_partial_runs(partial_runs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Merge a sender's runs that are at most ``max_gap`` steps apart, returning one row per run and receiver."""
    return (
        _with_run_bounds(partial_runs, max_gap, min_size=1)
        .groupBy(*_RUN_KEYS, "namedest")
        .agg(*_total_aggregates())
    )


def aggregate_bursts(
    partial_runs: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the partials of each complete run, keeping runs with at least ``velocity_min_tx`` transactions."""
    runs = partial_runs.groupBy(_RUN_KEYS).agg(
        *_total_aggregates(), count_distinct("namedest").alias("receivers")
    )
    return runs.filter(col("out_tx_count") >= settings.velocity_min_tx)


def _with_run_bounds(partial_runs: DataFrame, max_gap: int, min_size: int) -> DataFrame:
    """Set each partial's bounds to those of its full run, dropping runs with fewer than ``min_size`` transactions.

    Spans are pre-aggregated so the window functions process each one only once.
    """
    sender_window = Window.partitionBy("subject_entity_id").orderBy(
        "first_step", "last_step"
    )
    run_window = Window.partitionBy("subject_entity_id", "run_start")
    gap = try_subtract(
        "first_step",
        F.max("last_step").over(
            sender_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    spans_df = (
        partial_runs.groupBy(_RUN_KEYS)
        .agg(F.sum("out_tx_count").alias("size"))
        .withColumn("opens_at", when(gap <= max_gap, None).otherwise(col("first_step")))
        .withColumn("run_start", F.max("opens_at").over(sender_window))
        .withColumns(
            {
                "run_end": F.max("last_step").over(run_window),
                "size": F.sum("size").over(run_window),
            }
        )
        .filter(col("size") >= min_size)
        .select(*_RUN_KEYS, "run_start", "run_end")
    )
    bounds = {"first_step": col("run_start"), "last_step": col("run_end")}
    return (
        lookup_join(partial_runs, spans_df, _RUN_KEYS)
        .withColumns(bounds)
        .select(partial_runs.columns)
    )


def _total_aggregates() -> list[Column]:
    return [
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("out_tx_count", "total_amount")
    ]
