"""Core triage queries: velocity alerts, balance signals, cases, the review queue and the enriched queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import balance, queue
from ledgersift.plans import stages
from ledgersift.queries import query
from ledgersift.sources import tables
from ledgersift.sources.inputs import read_transaction_log
from ledgersift.sources.warehouse import Warehouse


@query
def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with six or more outgoing transactions in a 12-hour tumbling window."""
    with Warehouse.in_scratch(spark).update() as update:
        stages.store_velocity_alerts(update, read_transaction_log(spark, data_dir))
    return update.read(tables.VELOCITY_ALERTS)


@query
def balance_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outgoing transactions that spend from a zero balance or drain at least 90% of the balance."""
    with Warehouse.in_scratch(spark).update() as update:
        stages.store_signals(update, read_transaction_log(spark, data_dir))
    return update.read(tables.SIGNALS)


@query
def balance_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-days whose signals meet the review thresholds."""
    with Warehouse.in_scratch(spark).update() as update:
        stages.store_signals(update, read_transaction_log(spark, data_dir))
        stages.store_cases(update)
    return update.read(tables.CASES)


@query
def daily_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most severe cases per day, ranked in review order."""
    with Warehouse.in_scratch(spark).update() as update:
        update.replace(tables.CASES, compute_cases_from_log(spark, data_dir))
        stages.store_queue(update)
    return update.read(tables.QUEUE)


@query
def enriched_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue enriched with each case's largest signal and a human-readable reason."""
    return build_warehouse_with_enriched_queue(spark, data_dir).read(
        tables.ENRICHED_QUEUE
    )


def compute_signals_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals from the transaction log without storing them."""
    return balance.balance_signals(read_transaction_log(spark, data_dir))


def compute_cases_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases from the transaction log without storing them."""
    return balance.balance_cases(compute_signals_from_log(spark, data_dir))


def compute_queue_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the queue from the transaction log without storing it."""
    return queue.daily_queue(compute_cases_from_log(spark, data_dir))


def build_warehouse_with_queue(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse containing the queue computed from the transaction log."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(tables.QUEUE, compute_queue_from_log(spark, data_dir))
    return warehouse


def build_warehouse_with_signals_and_queue(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    """Create a scratch warehouse containing the signals and the queue, scanning the transaction log once."""
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.update() as update:
        stages.store_signals(update, read_transaction_log(spark, data_dir))
        update.replace(
            tables.QUEUE,
            queue.daily_queue(balance.balance_cases(update.read(tables.SIGNALS))),
        )
    return warehouse


def build_warehouse_with_enriched_queue(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    """Create a scratch warehouse containing the signals, the queue and the enriched queue."""
    warehouse = build_warehouse_with_signals_and_queue(spark, data_dir)
    with warehouse.update() as update:
        stages.store_enriched_queue(update)
    return warehouse
