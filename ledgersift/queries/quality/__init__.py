"""Data quality checks for transaction log defects that cause missed or false signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import quality, what_if
from ledgersift.queries import query
from ledgersift.queries.triage import compute_queue_from_log, compute_signals_from_log
from ledgersift.sources.inputs import read_transaction_log


@query
def tx_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of unknown types and of missing or invalid senders, amounts and balances."""
    return quality.profile_transaction_quality(read_transaction_log(spark, data_dir))


@query
def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions logged under different row IDs."""
    return quality.find_duplicate_transactions(read_transaction_log(spark, data_dir))


@query
def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose opening balance differs from the account's previous closing balance."""
    return quality.balance_continuity_breaks(read_transaction_log(spark, data_dir))


@query
def balance_arithmetic_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose old balance, amount and new balance do not reconcile."""
    return quality.find_balance_mismatches(read_transaction_log(spark, data_dir))


@query
def signal_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly zero-balance signal rate with the preceding week's baseline and flag spikes."""
    return quality.compute_signal_rate_drift(read_transaction_log(spark, data_dir))


@query
def zero_balance_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that repeatedly raise signals because their balance is always reported as zero."""
    return quality.find_zero_balance_accounts(
        read_transaction_log(spark, data_dir), compute_queue_from_log(spark, data_dir)
    )


@query
def queue_changes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue changes that result from deduplicating transactions."""
    return what_if.diff_queue_without_duplicates(
        compute_signals_from_log(spark, data_dir)
    )


@query
def queue_changes_without_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases that gained or lost their queue position because of a balance source outage."""
    return what_if.diff_queue_without_outages(read_transaction_log(spark, data_dir))


@query
def account_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt account names, whose transactions are missing from the account's cases, to canonical names."""
    return quality.find_account_name_variants(read_transaction_log(spark, data_dir))
