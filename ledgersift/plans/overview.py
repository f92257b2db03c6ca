"""Post-run summary reports: row counts per stage, data quality checks and top rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.money import is_too_large_to_sum
from ledgersift.operators import reports
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Warehouse


def build_run_overview(
    warehouse: Warehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Return summary reports on the stored tables, keyed by title. Each report has only a few rows."""
    snapshot = warehouse.snapshot()
    alerts = snapshot.read(tables.VELOCITY_ALERTS)
    signals = snapshot.read(tables.SIGNALS)
    cases, queue, enriched = map(
        snapshot.read, (tables.CASES, tables.QUEUE, tables.ENRICHED_QUEUE)
    )
    stage_outputs = {
        "tx_rows": snapshot.read(tables.TRANSACTIONS),
        "velocity_alerts": alerts,
        "signals": signals,
        "cases": cases,
        "queued_cases": queue,
        "enriched_cases": enriched,
    }
    oversized_amounts = stage_outputs["tx_rows"].filter(is_too_large_to_sum("amount"))
    return {
        "Rows per stage": reports.count_table_rows(stage_outputs),
        "Amounts left out of totals": reports.count_table_rows(
            {"unsummable_amounts": oversized_amounts}
        ),
        "Signals by reason": reports.signal_breakdown(signals),
        "Queue coverage": reports.compute_queue_coverage(queue),
        "Duplicate check": reports.check_duplicate_cases(enriched, signals, settings),
        "Busiest velocity alerts": reports.get_top_velocity_alerts(alerts),
        "Largest cases": reports.get_top_cases_by_amount(cases),
        "Highest scores": reports.get_top_queued_cases_by_score(queue),
        "First cases of the latest day": reports.get_latest_enriched_cases(enriched),
    }
