"""Streaming jobs for CSV export ingestion and live feed health monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift import scratch
from ledgersift.operators.feed import feed_health
from ledgersift.operators.ingest import ingest_exports
from ledgersift.plans.edits import (
    unpack_partition_days,
    collect_partition_days,
    append_and_return_new_rows,
    filter_new_rows,
)
from ledgersift.sources import tables
from ledgersift.sources.exports import read_named_exports
from ledgersift.sources.warehouse import Update, Warehouse
from ledgersift.streaming.runner import Job, create_warehouse_writer


def csv_ingest_job(exports_df: DataFrame, warehouse: Warehouse) -> Job:
    """Append each new export to ``LANDED_TRANSACTIONS`` and its invalid lines to ``LANDED_REJECTED_LINES``.

    The micro-batch that sees an export's first part file reads the entire export, so it is never split across
    batches. No ``tx_rowid`` is assigned, because it would depend on file arrival order.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        # Safe to collect: at most one row per file, and Spark has already listed those files to plan the batch.
        new_exports_df = scratch.checkpoint(
            filter_new_rows(update, tables.LANDED_EXPORTS, batch_df, "export")
        ).rows
        if export_paths := [path for (path,) in new_exports_df.collect()]:
            transactions_df, rejected_df = ingest_exports(
                read_named_exports(update.spark, export_paths)
            )
            update.append(tables.LANDED_TRANSACTIONS, transactions_df)
            update.append(tables.LANDED_REJECTED_LINES, rejected_df)
            update.append(tables.LANDED_EXPORTS, new_exports_df)

    output_tables = [
        tables.LANDED_TRANSACTIONS,
        tables.LANDED_REJECTED_LINES,
        tables.LANDED_EXPORTS,
    ]
    return [
        create_warehouse_writer(exports_df, warehouse, output_tables, process_batch)
    ]


def feed_health_job(feed: DataFrame, warehouse: Warehouse) -> Job:
    """Maintain one row per arrival hour in ``FEED_HEALTH``, adding each micro-batch's counts to the stored totals."""

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        deliveries = scratch.checkpoint(
            batch_df, days=collect_partition_days(tables.FEED_HEALTH)
        )
        days = unpack_partition_days(deliveries.metrics["days"])
        first_deliveries_df = append_and_return_new_rows(
            update, tables.FEED_IDS, deliveries.rows
        ).rows
        existing_df = update.read(tables.FEED_HEALTH, days)
        update.replace(
            tables.FEED_HEALTH,
            feed_health(deliveries.rows, first_deliveries_df, existing_df),
            days,
        )

    arrivals_df = feed.select(tables.FEED_IDS.schema.names)
    return [
        create_warehouse_writer(
            arrivals_df, warehouse, [tables.FEED_HEALTH, tables.FEED_IDS], process_batch
        )
    ]
