"""Graph queries on the transfer network: fund tracing, clustering and risk propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators.network import (
    chains,
    clusters,
    communities,
    cycles,
    risk,
    similarity,
    tracing,
)
from ledgersift.queries import query
from ledgersift.queries.triage import compute_queue_from_log, compute_signals_from_log
from ledgersift.sources.inputs import read_transaction_log


@query
def signal_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by flagged transfers."""
    return clusters.cluster_signal_accounts(
        compute_signals_from_log(spark, data_dir),
        compute_queue_from_log(spark, data_dir),
    )


@query
def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of each day's transfer graph."""
    return cycles.find_circular_flow_groups(read_transaction_log(spark, data_dir))


@query
def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a community in the transfer graph and rank communities by share of queued accounts."""
    return communities.detect_transfer_communities(
        read_transaction_log(spark, data_dir), compute_queue_from_log(spark, data_dir)
    )


@query
def case_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk propagated to each account from queued accounts through incoming transfers."""
    return risk.propagate_case_risk(
        read_transaction_log(spark, data_dir), compute_queue_from_log(spark, data_dir)
    )


@query
def trace_case_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that each queued case's funds could reach within four hops by the end of the next day."""
    queue = compute_queue_from_log(spark, data_dir)
    signals = compute_signals_from_log(spark, data_dir)
    return tracing.trace_case_funds(
        queue, signals, read_transaction_log(spark, data_dir)
    )


@query
def similar_counterparty_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with at least five receivers each whose receiver sets overlap by at least 60%."""
    return similarity.find_similar_counterparty_sets(
        read_transaction_log(spark, data_dir)
    )


@query
def layering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of three or more transfers in which each forwards 90-100% of the previous amount within a day."""
    return chains.find_layering_chains(read_transaction_log(spark, data_dir))
