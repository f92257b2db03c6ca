"""Summary counts, previews and validation checks for monitoring a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    grouping,
    lit,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.money import money_sum
from ledgersift.functions.money import money_sum
from ledgersift.functions.nulls import coalesce_zero
from ledgersift.functions.steps import window_start
from ledgersift.operators.balance import balance_signals, aggregate_daily_signals
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import StoredLookup
from ledgersift.operators.queue import (
    CASE_KEY,
    CASE_MEASURES,
    daily_queue,
    enrich_queue,
    with_enclosing_day,
)
from ledgersift.operators.ranking import first_per_group, top_n_overall
from ledgersift.operators.velocity import velocity_alerts
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

PREVIEW_ROWS = 5


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    indicators = union_by_name(
        df.select(lit(True).alias(name)) for name, df in tables.items()
    )
    return indicators.agg(*[F.count(name).alias(name) for name in tables])


def build_run_summary(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows each stage would produce from a transaction log, without writing any output tables."""
    signals = balance_signals(transactions, settings)
    daily_totals, observation = scratch.observe(
        aggregate_daily_signals(signals, settings),
        signals=coalesce_zero(F.sum("signal_count")),
    )
    cases = scratch.checkpoint(daily_totals.filter(rules.is_case(settings)))
    queue = scratch.checkpoint(daily_queue(cases.rows, settings))
    known_counts = {
        "signals": observation.get["signals"],
        "cases": cases.row_count,
        "queued_cases": queue.row_count,
    }
    summary = count_table_rows(
        {
            "tx_rows": transactions,
            "velocity_alerts": velocity_alerts(transactions, settings),
            "enriched_cases": enrich_queue(
                queue.rows, signals, settings, is_stored=True
            ),
        }
    )
    summary = summary.withColumns(
        {name: lit(count).cast("long") for name, count in known_counts.items()}
    )
    return summary.select("tx_rows", "velocity_alerts", *known_counts, "enriched_cases")


def signal_breakdown(signals: DataFrame) -> DataFrame:
    """Count signals by reason, most frequent first."""
    counts = signals.groupBy("reason_code").agg(F.count("*").alias("signal_count"))
    ranked = top_n_overall(
        counts, [desc("signal_count"), "reason_code"], len(rules.REASON_CODES)
    )
    return ranked.select("reason_code", "signal_count", "list_rank")


def build_signal_volume_rollup(
    signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate signals into a cube over day, type and reason; the ``all_`` columns flag subtotal rows."""
    dimensions = {
        "all_days": "day_start_step",
        "all_types": "type",
        "all_reasons": "reason_code",
    }
    # Pre-aggregate per subject because the cube expands each input row into eight.
    subject_totals = (
        signals.withColumn("day_start_step", window_start("step", settings.day_steps))
        .groupBy("subject_entity_id", *dimensions.values())
        .agg(
            F.count("*").alias("signal_count"),
            money_sum("amount").alias("total_amount"),
        )
    )
    summary = subject_totals.cube(*dimensions.values()).agg(
        *[(grouping(column) == 1).alias(flag) for flag, column in dimensions.items()],
        F.sum("signal_count").alias("signal_count"),
        F.sum("total_amount").alias("total_amount"),
        count_distinct("subject_entity_id").alias("subjects"),
    )
    return summary.select(
        *dimensions, *dimensions.values(), "signal_count", "total_amount", "subjects"
    )


def compute_queue_coverage(queue: DataFrame) -> DataFrame:
    """Count the queued cases and the distinct days they cover."""
    return queue.agg(
        F.count("*").alias("queue_rows"),
        count_distinct("day_start_step").alias("queue_days"),
    )


def find_duplicate_cases(enriched: DataFrame) -> DataFrame:
    """Return duplicate case keys in the enriched queue. The result must be empty for a valid queue."""
    return (
        enriched.groupBy(CASE_KEY)
        .agg(F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def check_duplicate_cases(
    enriched: DataFrame, signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count stored cases with a tie for the largest signal, and any duplicates caused by those ties."""
    case_lookup = StoredLookup(enriched.select(CASE_KEY), CASE_KEY)
    amount_counts = (
        case_lookup.narrow(with_enclosing_day(signals, settings))
        .groupBy(*CASE_KEY, "amount")
        .count()
    )
    tied_cases = first_per_group(amount_counts, CASE_KEY, [desc("amount")]).filter(
        col("count") > 1
    )
    return count_table_rows(
        {
            "enriched_rows": case_lookup.rows,
            "tied_case_days": case_lookup.join(tied_cases, "left_semi"),
            "duplicate_case_days": find_duplicate_cases(case_lookup.rows),
        }
    )


def get_top_velocity_alerts(alerts: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the velocity alerts with the most transactions."""
    order_by = [
        desc("out_tx_count"),
        asc_nulls_last("subject_entity_id"),
        asc_nulls_last("start_step"),
    ]
    return top_n_overall(alerts, order_by, limit)


def get_top_cases_by_amount(cases: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the cases with the largest total amounts, whether or not they are queued."""
    order_by = [
        desc("total_amount"),
        asc_nulls_last("subject_entity_id"),
        asc_nulls_last("start_step"),
    ]
    return top_n_overall(
        cases.select("subject_entity_id", "start_step", "end_step", *CASE_MEASURES),
        order_by,
        limit,
    )


def get_top_queued_cases_by_score(
    queue: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the queued cases with the highest priority scores across all days."""
    projected = queue.select(
        *CASE_KEY,
        "total_amount",
        "impossible_count",
        "drain_count",
        "priority_score",
        "day_rank",
    )
    return top_n_overall(
        projected, [desc("priority_score"), *map(asc_nulls_last, CASE_KEY)], limit
    )


def get_latest_enriched_cases(
    enriched: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top-ranked enriched cases from the most recent days."""
    evidence_cols = [
        "evidence_step",
        "evidence_type",
        "evidence_amount",
        "evidence_namedest",
    ]
    projected = enriched.select(
        *CASE_KEY, "day_rank", *evidence_cols, "primary_reason_text"
    )
    return top_n_overall(projected, [desc("day_start_step"), "day_rank"], limit)


def compute_daily_control_totals(df: DataFrame, day: Column) -> DataFrame:
    """Compute a result table's daily row count, distinct accounts and total amount for downstream reconciliation."""
    subject_col = "nameorig" if "nameorig" in df.columns else "subject_entity_id"
    amount = next(
        (col(name) for name in ("amount", "total_amount") if name in df.columns), lit(0)
    )
    return df.groupBy(day.alias("day_start_step")).agg(
        F.count("*").alias("row_count"),
        count_distinct(subject_col).alias("subjects"),
        money_sum(amount).alias("amount_sum"),
    )
