"""Detectors for laundering patterns that the balance and velocity rules do not cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    struct,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.money import money_sum
from ledgersift.functions.nulls import all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.operators.joins import join_latest_event, lookup_join
from ledgersift.operators.matching import with_earlier_match
from ledgersift.operators.network.edges import build_non_self_transfer_edges
from ledgersift.operators.queue import CASE_KEY
from ledgersift.operators.ranking import first_per_group
from ledgersift.operators.velocity import filter_outgoing
from ledgersift.settings import (
    CASH_OUT,
    DEFAULT_SETTINGS,
    STEPS_PER_DAY,
    TRANSFER,
    RuleSettings,
)

PAIR_KEY = ["subject_entity_id", "namedest"]
CASH_OUT_SPAN = 12
ROUND_TRIP_SPAN = 7 * STEPS_PER_DAY
WATCH_SPAN = 7 * STEPS_PER_DAY

_LEG_COLUMNS = ["tx_rowid", "step", "amount"]


def get_first_payments(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the earliest outgoing transaction from each sender to each receiver."""
    payments = filter_outgoing(transactions, settings).filter(
        all_not_null("step", *PAIR_KEY)
    )
    return first_per_group(
        payments.select("tx_rowid", *PAIR_KEY, "step", "type", "amount"),
        PAIR_KEY,
        ["step", "tx_rowid"],
    )


def counterparty_novelty_signals(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each first payment to a receiver, with the number of distinct receivers the sender paid before that hour."""
    first_payments = scratch.checkpoint(get_first_payments(transactions, settings)).rows
    hour_key = ["subject_entity_id", "step"]
    running_count = F.sum("count").over(
        Window.partitionBy("subject_entity_id").orderBy("step")
    )
    receiver_counts = (
        first_payments.groupBy(hour_key)
        .count()
        .select(*hour_key, (running_count - col("count")).alias("known_receivers"))
    )
    return lookup_join(first_payments, receiver_counts, hour_key).select(
        *first_payments.columns, "known_receivers"
    )


def is_cash_out() -> Column:
    """Return a predicate matching withdrawals with a non-null step and amount."""
    return (col("type") == CASH_OUT) & all_not_null("step", "amount")


def is_large_transfer(settings: RuleSettings) -> Column:
    """Return a predicate matching large transfers with a non-null step and receiver."""
    return (
        (col("type") == TRANSFER)
        & all_not_null("step", "namedest")
        & (col("amount") >= settings.min_large_amount)
    )


def find_cash_outs_after_transfer(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    lookback_steps: int = CASH_OUT_SPAN,
) -> DataFrame:
    """Find withdrawals that drain the latest large transfer the account received within ``lookback_steps``."""
    withdrawals = transactions.filter(is_cash_out()).select(
        col("tx_rowid").alias("cash_tx_rowid"),
        col("nameorig").alias("subject_entity_id"),
        col("step").alias("cash_step"),
        col("amount").alias("cash_amount"),
    )
    transfers = transactions.filter(is_large_transfer(settings)).select(
        col("namedest").alias("subject_entity_id"),
        col("tx_rowid").alias("transfer_tx_rowid"),
        col("nameorig").alias("source_account"),
        col("step").alias("transfer_step"),
        col("amount").alias("transfer_amount"),
    )
    latest_per_hour = first_per_group(
        transfers, ["subject_entity_id", "transfer_step"], [desc("transfer_tx_rowid")]
    )
    matched = join_latest_event(
        withdrawals,
        latest_per_hour,
        ["subject_entity_id"],
        "cash_step",
        "transfer_step",
        lookback_steps,
    )
    return matched.select(
        *withdrawals.columns,
        *transfers.columns[1:],
        try_divide("cash_amount", "transfer_amount").alias("cash_ratio"),
    ).filter(col("cash_ratio") >= settings.drain_ratio)


def find_round_trip_transfers(
    transactions: DataFrame,
    lookback_steps: int = ROUND_TRIP_SPAN,
    tolerance: float = 0.1,
) -> DataFrame:
    """Find transfers that match an earlier transfer in the opposite direction within ``lookback_steps``.

    Amounts must agree within the relative ``tolerance``. If several transfers match, the first one in the latest
    hour is used. Transfers within an hour are ordered by row id.
    """
    join_keys = ["subject_entity_id", "via_account"]
    transfers = (
        build_non_self_transfer_edges(transactions, carry=["tx_rowid"])
        .filter(all_not_null("step"))
        .select("src", "dst", *_LEG_COLUMNS)
    )
    outbound_legs = transfers.toDF(*join_keys, *_LEG_COLUMNS)
    return_legs = transfers.toDF(*reversed(join_keys), *_LEG_COLUMNS)
    return with_earlier_match(
        return_legs,
        outbound_legs,
        join_keys,
        (1 - tolerance, 1 + tolerance),
        lookback_steps,
    ).select(
        *join_keys,
        *[col("earlier")[name].alias(f"out_{name}") for name in _LEG_COLUMNS],
        *[col(name).alias(f"back_{name}") for name in _LEG_COLUMNS],
        try_divide("amount", "earlier.amount").alias("returned_share"),
    )


def detect_structuring(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    margin: float = 0.1,
    window_days: int = 3,
    min_payments: int = 3,
) -> DataFrame:
    """Flag days ending a window where most of a sender's payments, and at least ``min_payments``, are near-threshold.

    A near-threshold payment is within ``margin`` below the large-amount threshold, suggesting a larger sum was split
    to stay under it.
    """
    threshold = settings.min_large_amount
    amount = col("amount")
    is_near_threshold = (amount >= threshold * (1 - margin)) & (amount < threshold)
    aggregations = {
        "out_tx_count": count("*"),
        "just_short_count": count_if(is_near_threshold),
        "just_short_amount": money_sum(when(is_near_threshold, amount)),
    }
    daily_totals = (
        filter_outgoing(transactions, settings)
        .filter(all_not_null("subject_entity_id", "step"))
        .groupBy(
            "subject_entity_id",
            window_start("step", settings.day_steps).alias("day_start_step"),
        )
        .agg(
            *[expr.alias(name) for name, expr in aggregations.items()],
            bool_or(is_near_threshold).alias("adds_one"),
        )
    )
    account_window = Window.partitionBy("subject_entity_id").orderBy("day_start_step")
    rolling_window = account_window.rangeBetween(
        (1 - window_days) * settings.day_steps, 0
    )
    near_threshold_count = col("just_short_count")
    return (
        daily_totals.withColumns(
            {name: F.sum(name).over(rolling_window) for name in aggregations}
        )
        .filter(
            col("adds_one")
            & (near_threshold_count >= min_payments)
            & (2 * near_threshold_count > col("out_tx_count"))
        )
        .drop("adds_one")
    )


def get_queued_subject_activity(
    transactions: DataFrame,
    queue: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    watch_steps: int = WATCH_SPAN,
) -> DataFrame:
    """Return outgoing transactions made within ``watch_steps`` after a day for which the sender was queued.

    Each transaction is joined to the sender's latest such case. ``transactions`` may be a streaming DataFrame.
    """
    watchlist = queue.filter(all_not_null(*CASE_KEY)).select(
        "subject_entity_id",
        try_add("day_end_step", lit(1)).alias("watched_from"),
        col("day_start_step").alias("case_day_start_step"),
        col("day_rank").alias("case_day_rank"),
        col("total_amount").alias("case_total_amount"),
    )
    transaction_columns = [
        "tx_rowid",
        "subject_entity_id",
        "step",
        "type",
        "amount",
        "namedest",
    ]
    outgoing = filter_outgoing(transactions, settings).select(transaction_columns)
    matched = join_latest_event(
        outgoing, watchlist, ["subject_entity_id"], "step", "watched_from", watch_steps
    )
    return matched.select(
        *transaction_columns,
        "case_day_start_step",
        "case_day_rank",
        "case_total_amount",
    )


def find_fan_in_receivers(
    signals: DataFrame,
    queue: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    min_senders: int = 3,
) -> DataFrame:
    """Find accounts that receive flagged transfers from at least ``min_senders`` other accounts in one day."""
    sender_totals = (
        signals.filter(
            (col("type") == TRANSFER)
            & all_not_null("step")
            & (col("subject_entity_id") != col("namedest"))
        )
        .groupBy(
            *PAIR_KEY, window_start("step", settings.day_steps).alias("day_start_step")
        )
        .agg(count("*").alias("signals"), money_sum("amount").alias("sent"))
    )
    return (
        lookup_join(
            sender_totals, queue.select(*CASE_KEY, "day_rank"), CASE_KEY, "left"
        )
        .groupBy("namedest", "day_start_step")
        .agg(
            count("*").alias("senders"),
            F.sum("signals").alias("signal_count"),
            F.sum("sent").alias("total_amount"),
            count("day_rank").alias("queued_senders"),
            F.min(struct(-col("sent"), "subject_entity_id"))
            .getField("subject_entity_id")
            .alias("top_sender"),
        )
        .filter(col("senders") >= min_senders)
    )


def detect_account_baseline_spikes(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    baseline_days: int = 7,
    min_active_days: int = 3,
    spike_factor: int = 5,
) -> DataFrame:
    """Flag days on which an account sends a large total of at least ``spike_factor`` times its recent daily average."""
    daily_totals = (
        filter_outgoing(transactions, settings)
        .filter(all_not_null("subject_entity_id", "step") & (col("amount") > 0))
        .groupBy(
            "subject_entity_id",
            window_start("step", settings.day_steps).alias("day_start_step"),
        )
        .agg(money_sum("amount").alias("day_amount"))
    )
    account_window = Window.partitionBy("subject_entity_id").orderBy("day_start_step")
    baseline_window = account_window.rangeBetween(
        -baseline_days * settings.day_steps, -1
    )
    day_amount = col("day_amount")
    baseline_total = col("baseline_total")
    return (
        daily_totals.withColumns(
            {
                "active_days": count("*").over(baseline_window),
                "baseline_total": F.sum(day_amount).over(baseline_window),
            }
        )
        .filter(
            (col("active_days") >= min_active_days)
            & (day_amount >= settings.min_large_amount)
        )
        .filter(day_amount * baseline_days >= baseline_total * spike_factor)
        .withColumn("baseline_amount", baseline_total.cast("double") / baseline_days)
        .drop("baseline_total")
    )


def detect_dormant_account_reactivations(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    min_idle_days: int = 14,
) -> DataFrame:
    """Flag days on which an account sends a large total after at least ``min_idle_days`` of inactivity.

    This is typical of a taken-over or sold account, which has no recent baseline for spike detection. Incoming
    payments do not end dormancy because the holder does not initiate them. Activity before an account's first row
    is unknown, so that period does not count as dormant.
    """
    outgoing_amount = when(
        rules.is_outgoing(settings) & (col("amount") > 0), col("amount")
    )
    day = window_start("step", settings.day_steps).alias("day_start_step")
    previous_active_day = lag("day_start_step").over(
        Window.partitionBy("subject_entity_id").orderBy("day_start_step")
    )
    return (
        transactions.filter(all_not_null("nameorig", "step"))
        .groupBy(col("nameorig").alias("subject_entity_id"), day)
        .agg(
            count(outgoing_amount).alias("out_tx_count"),
            money_sum(outgoing_amount).alias("out_amount"),
        )
        .withColumn(
            "idle_days",
            (
                try_subtract("day_start_step", previous_active_day) / settings.day_steps
            ).cast("long")
            - 1,
        )
        .filter(
            (col("idle_days") >= min_idle_days)
            & (col("out_amount") >= settings.min_large_amount)
        )
    )
