"""Trace a queued case's flagged transfers forward in time to find the accounts the funds may have reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from ledgersift import scratch
from ledgersift.functions.steps import enclosing_window_start, window_start
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import Lookup, ShardedJoinInput, lookup_join
from ledgersift.operators.network.edges import build_transfer_edges
from ledgersift.operators.queue import CASE_KEY
from ledgersift.settings import DEFAULT_SETTINGS, STEPS_PER_DAY, RuleSettings

EDGES_PER_SHARD = 10_000

_SENDER_DAY_KEY = ["src", "day"]


def trace_case_funds(
    queue: DataFrame,
    signals: DataFrame,
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    max_hops: int = 4,
    grace_steps: int = STEPS_PER_DAY,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return the accounts reachable from a case's signals along paths whose steps never decrease.

    Paths are cut off ``grace_steps`` after the case's day. They are never enumerated: only the earliest arrival at an
    account determines what is reachable from it, and an account is expanded again only if its arrival time improves.
    """
    day = window_start("step", settings.day_steps)
    flagged = (
        build_transfer_edges(signals, "subject_entity_id")
        .select("src", day, "dst", "step")
        .toDF(*CASE_KEY, "dst", "step")
    )
    arrivals = _get_earliest_arrivals(
        [
            _edges_to_arrivals(
                lookup_join(flagged, queue.select(CASE_KEY), CASE_KEY, "left_semi"), 1
            )
        ],
        1,
    )

    cutoff_step = col("day_start_step") + (settings.day_steps - 1 + grace_steps)
    daily_edges = build_transfer_edges(transactions).select(
        "src", "dst", "step", enclosing_window_start("step", STEPS_PER_DAY).alias("day")
    )
    sharded_edges = ShardedJoinInput(daily_edges, _SENDER_DAY_KEY, edges_per_shard)
    remaining_days = sequence(
        enclosing_window_start("first_step", STEPS_PER_DAY),
        cutoff_step,
        lit(STEPS_PER_DAY),
    )
    for hop in range(2, max_hops + 1):
        arrivals = scratch.checkpoint(arrivals).rows
        sources = arrivals.filter("is_news").select(
            *CASE_KEY, col("account_id").alias("src"), "first_step"
        )
        frontier = Lookup(
            sources.withColumn("day", explode(remaining_days)), _SENDER_DAY_KEY
        )
        if not frontier.row_count:
            break
        valid_edges = sharded_edges.join(frontier).filter(
            col("step").between(col("first_step"), cutoff_step)
        )
        arrivals = _get_earliest_arrivals(
            [arrivals, _edges_to_arrivals(valid_edges, hop)], hop
        )
    return arrivals.filter(col("account_id") != col("subject_entity_id")).drop(
        "is_news"
    )


def _edges_to_arrivals(edges: DataFrame, hop: int) -> DataFrame:
    arrival_columns = {
        "account_id": col("dst"),
        "hops": lit(hop),
        "first_step": col("step"),
    }
    return edges.withColumns(arrival_columns).select(*CASE_KEY, *arrival_columns)


def _get_earliest_arrivals(arrivals: list[DataFrame], hop: int) -> DataFrame:
    """Return the earliest arrival per case and account. ``is_news`` marks those added or improved by this hop."""
    previous_first_step = F.min(when(col("hops") < hop, col("first_step")))
    grouped_arrivals = union_by_name(arrivals).groupBy(*CASE_KEY, "account_id")
    return grouped_arrivals.agg(
        F.min("hops").alias("hops"),
        F.min("first_step").alias("first_step"),
        (~F.min("first_step").eqNullSafe(previous_first_step)).alias("is_news"),
    )
