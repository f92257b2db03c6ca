"""Investigation queries: case lookups, supporting transactions and account history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import investigate, profiles
from ledgersift.plans import stages
from ledgersift.plans.investigation import Investigation, export_dossiers
from ledgersift.queries import query, stored
from ledgersift.queries.triage import (
    compute_queue_from_log,
    build_warehouse_with_queue,
    build_warehouse_with_signals_and_queue,
)
from ledgersift.sources import tables
from ledgersift.sources.inputs import read_transaction_log, read_requests
from ledgersift.sources.published import PublishedTables
from ledgersift.sources.warehouse import Warehouse


@query
def case_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-text request with its matching queued case, or the reason it is unmatched."""
    return Investigation(
        build_warehouse_with_queue(spark, data_dir), read_requests(spark, data_dir)
    ).answers


@query
def case_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 signals of each requested case, with zero-balance signals first."""
    return Investigation(
        build_warehouse_with_signals_and_queue(spark, data_dir),
        read_requests(spark, data_dir),
    ).evidence()


@query
def case_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest outgoing transactions on the day of each requested case."""
    return Investigation(
        _load_transaction_log(build_warehouse_with_queue(spark, data_dir), data_dir),
        read_requests(spark, data_dir),
    ).context()


@query
def account_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily activity and queue ranks of each requested account."""
    warehouse = _load_transaction_log(
        build_warehouse_with_queue(spark, data_dir), data_dir
    )
    return Investigation(warehouse, read_requests(spark, data_dir)).account_history()


@query
def case_dossier_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per queued case for a review tool to import, then read the export back."""
    target = PublishedTables.in_scratch(spark)
    export_dossiers(
        _load_transaction_log(
            build_warehouse_with_signals_and_queue(spark, data_dir), data_dir
        ),
        target,
    )
    return target.read(tables.DOSSIERS)


@query
def queue_review_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued case with the number of times it was opened and the first investigator to open it."""
    return investigate.get_queue_review_status(
        read_requests(spark, data_dir), compute_queue_from_log(spark, data_dir)
    )


@query
def account_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sent and received transactions by account and day."""
    return stored(
        tables.ACCOUNT_DAYS,
        profiles.account_day_profile(read_transaction_log(spark, data_dir)),
    )


def _load_transaction_log(warehouse: Warehouse, data_dir: str) -> Warehouse:
    with warehouse.update() as update:
        stages.store_transactions(
            update, read_transaction_log(warehouse.spark, data_dir)
        )
    return warehouse
