"""Maintenance queries: applying and auditing corrections and late-arriving data, archiving and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersift import schemas, scratch
from ledgersift.operators import reports, what_if
from ledgersift.operators.frames import union_by_name
from ledgersift.plans import full_run, maintenance, retention, stages
from ledgersift.queries import query
from ledgersift.queries.ingest import restore_exports_to_scratch
from ledgersift.queries.triage import build_warehouse_with_signals_and_queue
from ledgersift.sources import tables
from ledgersift.sources.inputs import read_corrections, read_feed, read_transaction_log
from ledgersift.sources.published import PublishedTables
from ledgersift.sources.warehouse import Warehouse


@query
def merge_tx_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the stored transaction log and return the result."""
    warehouse = _build_warehouse_with_log(spark, data_dir)
    maintenance.merge_corrections(warehouse, read_corrections(spark, data_dir))
    return warehouse.read(tables.TRANSACTIONS).select(
        *schemas.TRANSACTIONS.names, "last_change_id"
    )


@query
def incremental_queue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's new transactions to a completed run and return the refreshed enriched queue."""
    warehouse = _build_warehouse_with_log(spark, data_dir)
    full_run.run_rules(warehouse)
    maintenance.add_transactions(warehouse, read_feed(spark, data_dir))
    return maintenance.read_refreshed_queue(warehouse)


@query
def queue_changes_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue entries that corrections add, remove, update or rerank."""
    return what_if.diff_queue_after_corrections(
        read_transaction_log(spark, data_dir), read_corrections(spark, data_dir)
    )


@query
def queue_as_of_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's queue as of each day's close with the final queue that includes late-arriving rows."""
    return what_if.compare_day_close_queue(read_feed(spark, data_dir))


@query
def tx_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected transaction, with its changed columns and any signal it raised."""
    warehouse = Warehouse.in_scratch(spark)
    retention.record_versions(
        warehouse,
        read_corrections(spark, data_dir),
        read_transaction_log(spark, data_dir),
    )
    return warehouse.read(tables.VERSIONS)


@query
def archive_aged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the first 16 days, except rows that queued cases need, and return the stored log and the archive."""
    warehouse = build_warehouse_with_signals_and_queue(spark, data_dir)
    with warehouse.update() as update:
        stages.store_transactions(update, read_transaction_log(spark, data_dir))
    retention.archive_aged(warehouse)
    return retention.read_retention_states(warehouse)


@query
def publish_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published tables' daily control totals after a run on the log and after a rerun on the exports."""
    warehouse = _build_warehouse_with_log(spark, data_dir)
    target = PublishedTables.in_scratch(spark)

    def run_and_publish(run_no: int) -> DataFrame:
        full_run.run_rules(warehouse)
        retention.publish_results(warehouse, target)
        warehouse.free_replaced()
        control_totals = union_by_name(
            reports.compute_daily_control_totals(
                target.read(table), table.day()
            ).select(
                lit(run_no).alias("run_no"), lit(table.name).alias("table_name"), "*"
            )
            for _, table in retention.PUBLISHED_TABLES
        )
        return scratch.checkpoint(control_totals).rows

    first_run_totals = run_and_publish(1)
    with warehouse.update() as update:
        stages.load_exports(
            update, restore_exports_to_scratch(spark, data_dir), allow_empty=True
        )
    return first_run_totals.unionByName(run_and_publish(2))


def _build_warehouse_with_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.update() as update:
        stages.store_transactions(update, read_transaction_log(spark, data_dir))
    return warehouse
