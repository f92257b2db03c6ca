"""Rule evaluation against fraud labels, and backtests of alternative parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import backtest, evaluation, master, velocity
from ledgersift.queries import query
from ledgersift.sources.inputs import read_transaction_log, read_rule_settings


@query
def hit_rate_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate among each day's top 10, 50, 100 and 200 queued cases."""
    return evaluation.compute_hit_rate_at_k(read_transaction_log(spark, data_dir))


@query
def queue_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workload and detected fraud at daily caps of 25, 50, 100 and so on, until all cases are included."""
    return evaluation.compute_queue_depth_curve(read_transaction_log(spark, data_dir))


@query
def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall for velocity alerts, signals, cases and the queue."""
    return evaluation.compute_rule_precision_recall(
        read_transaction_log(spark, data_dir)
    )


@query
def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and fraudulent account-days flagged by each combination of rules."""
    return master.compute_rule_overlap(read_transaction_log(spark, data_dir))


@query
def missed_fraud_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fraudulent transaction with the stage that filtered it out, or its rank if it was queued."""
    return evaluation.build_missed_fraud_funnel(read_transaction_log(spark, data_dir))


@query
def drain_ratio_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal count and detected fraud for each drain threshold from 50% to 100%."""
    return evaluation.compute_drain_ratio_curve(read_transaction_log(spark, data_dir))


@query
def velocity_peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of outgoing transaction counts per account in 4-, 12- and 24-hour windows."""
    return velocity.profile_velocity_peaks(read_transaction_log(spark, data_dir))


@query
def balance_settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the balance rule, returning the workload and detected fraud for each stored parameter set."""
    return backtest.balance_settings_backtest(
        read_transaction_log(spark, data_dir), read_rule_settings(spark, data_dir)
    )


@query
def velocity_settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the velocity rule, returning the alerts and detected fraud for each stored parameter set."""
    return backtest.velocity_settings_backtest(
        read_transaction_log(spark, data_dir), read_rule_settings(spark, data_dir)
    )
