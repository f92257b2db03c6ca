"""Streaming queries. Each runs a job until all available input is processed and returns its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans import stages
from ledgersift.queries import query
from ledgersift.queries.ingest import restore_exports_to_scratch
from ledgersift.queries.triage import build_warehouse_with_queue
from ledgersift.sources import tables
from ledgersift.sources.exports import stream_exports
from ledgersift.sources.inputs import (
    read_transaction_log,
    stream_corrections,
    stream_feed,
)
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import cases, intake, patterns, windows
from ledgersift.streaming.runner import run_available_now


@query
def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append typed rows from CSV exports as they land, ingesting each file exactly once."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        intake.csv_ingest_job(
            stream_exports(spark, restore_exports_to_scratch(spark, data_dir)),
            warehouse,
        )
    )
    return warehouse.read(tables.LANDED_TRANSACTIONS).drop("extra_columns")


@query
def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's volume, duplicates and delays by arrival hour."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(intake.feed_health_job(stream_feed(spark, data_dir), warehouse))
    return warehouse.read(tables.FEED_HEALTH)


@query
def stream_balance_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's balance signals, deduplicated across redeliveries."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        cases.balance_signals_job(stream_feed(spark, data_dir), warehouse)
    )
    return warehouse.read(tables.LIVE_SIGNALS)


@query
def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity alerts from feed rows that arrive at most one day late."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        windows.velocity_alerts_job(stream_feed(spark, data_dir), warehouse)
    )
    return warehouse.read(tables.LIVE_VELOCITY_ALERTS)


@query
def stream_balance_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balance cases from feed rows that arrive at most one day late."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        windows.balance_cases_job(stream_feed(spark, data_dir), warehouse)
    )
    return warehouse.read(tables.LIVE_CASES)


@query
def stream_enriched_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's enriched queue, refreshed after every micro-batch."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(cases.enriched_queue_job(stream_feed(spark, data_dir), warehouse))
    return warehouse.read(tables.ENRICHED_QUEUE)


@query
def stream_case_open_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notice per case in the feed, as of the hour it first met the rule."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(cases.case_notices_job(stream_feed(spark, data_dir), warehouse))
    return warehouse.read(tables.CASE_NOTICES)


@query
def stream_corrected_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections stream to the transaction log's stored cases and return the result."""
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.update() as update:
        stages.store_signals(update, read_transaction_log(spark, data_dir))
        stages.store_cases(update)
    run_available_now(
        cases.corrected_cases_job(stream_corrections(spark, data_dir), warehouse)
    )
    return warehouse.read(tables.CASES)


@query
def stream_outgoing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of outgoing transactions in feed rows that arrive at most one day late."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        patterns.outgoing_bursts_job(stream_feed(spark, data_dir), warehouse)
    )
    return warehouse.read(tables.LIVE_BURSTS)


@query
def stream_transfer_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cash-outs of large transfers in feed rows that arrive at most one day late."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        patterns.transfer_cash_out_job(stream_feed(spark, data_dir), warehouse)
    )
    return warehouse.read(tables.LIVE_CASH_OUTS)


@query
def stream_counterparty_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's first payment for each sender-receiver pair not seen in the transaction log."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        patterns.counterparty_novelty_job(
            stream_feed(spark, data_dir),
            warehouse,
            history=read_transaction_log(spark, data_dir),
        )
    )
    return warehouse.read(tables.LIVE_NOVELTY_SIGNALS)


@query
def stream_queued_subject_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's outgoing transactions from accounts that were in the log's queue in the preceding week."""
    warehouse = build_warehouse_with_queue(spark, data_dir)
    run_available_now(
        patterns.queued_subject_watch_job(stream_feed(spark, data_dir), warehouse)
    )
    return warehouse.read(tables.WATCH_MATCHES)
