"""Run reports: row counts, consistency checks and top-five lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import queue, reports, velocity
from ledgersift.queries import query
from ledgersift.queries.triage import (
    compute_cases_from_log,
    compute_queue_from_log,
    compute_signals_from_log,
    build_warehouse_with_enriched_queue,
)
from ledgersift.sources import tables
from ledgersift.sources.inputs import read_transaction_log


@query
def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the row count of every stage, from the transaction log to the enriched queue."""
    return reports.build_run_summary(read_transaction_log(spark, data_dir))


@query
def signal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals by reason code."""
    return reports.signal_breakdown(compute_signals_from_log(spark, data_dir))


@query
def signal_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal counts, amounts and account counts by day, type and reason, with all subtotals."""
    return reports.build_signal_volume_rollup(compute_signals_from_log(spark, data_dir))


@query
def queue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the queued cases and the distinct days they cover."""
    return reports.compute_queue_coverage(compute_queue_from_log(spark, data_dir))


@query
def duplicate_case_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases with tied evidence and cases duplicated in the stored enriched queue."""
    snapshot = build_warehouse_with_enriched_queue(spark, data_dir).snapshot()
    return reports.check_duplicate_cases(
        snapshot.read(tables.ENRICHED_QUEUE), snapshot.read(tables.SIGNALS)
    )


@query
def top_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five velocity alerts by transaction count."""
    return reports.get_top_velocity_alerts(
        velocity.velocity_alerts(read_transaction_log(spark, data_dir))
    )


@query
def top_cases_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cases by total amount."""
    return reports.get_top_cases_by_amount(compute_cases_from_log(spark, data_dir))


@query
def top_queue_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five queued cases by priority score."""
    return reports.get_top_queued_cases_by_score(
        compute_queue_from_log(spark, data_dir)
    )


@query
def latest_enriched_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-ranked enriched cases of the most recent day."""
    enriched_queue = queue.enrich_queue(
        compute_queue_from_log(spark, data_dir),
        compute_signals_from_log(spark, data_dir),
    )
    return reports.get_latest_enriched_cases(enriched_queue)
