"""Detection rules beyond the two core rules, and the master queue that combines multiple rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import bursts, master, patterns, velocity
from ledgersift.queries import query, stored
from ledgersift.queries.triage import compute_queue_from_log, compute_signals_from_log
from ledgersift.sources import tables
from ledgersift.sources.inputs import read_transaction_log


@query
def counterparty_novelty_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payment for each sender-receiver pair."""
    return stored(
        tables.NOVELTY_SIGNALS,
        patterns.counterparty_novelty_signals(read_transaction_log(spark, data_dir)),
    )


@query
def master_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 accounts per day, ranked by agreement among the balance, velocity and novelty rules."""
    return stored(
        tables.MASTER_QUEUE, master.master_queue(read_transaction_log(spark, data_dir))
    )


@query
def sliding_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours at which an account has six or more outgoing transactions in the trailing 12-hour window."""
    return velocity.compute_sliding_velocity_alerts(
        read_transaction_log(spark, data_dir)
    )


@query
def outgoing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of six or more outgoing transactions with gaps of at most two hours."""
    return bursts.outgoing_bursts(read_transaction_log(spark, data_dir))


@query
def transfer_then_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash-outs that withdraw nearly all of a large transfer received in the preceding 12 hours."""
    return patterns.find_cash_outs_after_transfer(read_transaction_log(spark, data_dir))


@query
def fan_in_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that receive flagged transfers from three or more senders in a day."""
    return patterns.find_fan_in_receivers(
        compute_signals_from_log(spark, data_dir),
        compute_queue_from_log(spark, data_dir),
    )


@query
def account_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an active account sends five times its daily average for the preceding week."""
    return patterns.detect_account_baseline_spikes(
        read_transaction_log(spark, data_dir)
    )


@query
def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers that the receiver sends back within seven days, with a 10% tolerance on the amount."""
    return patterns.find_round_trip_transfers(read_transaction_log(spark, data_dir))


@query
def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders for whom most payments in a three-day window, and at least three, are just under 200,000."""
    return patterns.detect_structuring(read_transaction_log(spark, data_dir))


@query
def dormant_account_wakeups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an account sends 200,000 or more after at least two weeks of inactivity."""
    return patterns.detect_dormant_account_reactivations(
        read_transaction_log(spark, data_dir)
    )
