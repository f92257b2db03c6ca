"""Review workload queries: queue overflow, related cases and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import backlog, balance, workload
from ledgersift.queries import query
from ledgersift.queries.triage import (
    compute_cases_from_log,
    compute_queue_from_log,
    compute_signals_from_log,
)


@query
def queue_overflow_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cases and amounts excluded each day by the 200-case cap."""
    return workload.compute_daily_queue_overflow(
        compute_cases_from_log(spark, data_dir)
    )


@query
def queue_backlog_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's review day, assuming cases over the cap carry over instead of being dropped."""
    return backlog.queue_backlog_carry_over(compute_cases_from_log(spark, data_dir))


@query
def rank_score_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-ranking cases whose position by priority score differs from their queue rank."""
    return workload.rank_score_disagreement(compute_cases_from_log(spark, data_dir))


@query
def below_threshold_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic daily sample of 20 flagged accounts below the case thresholds."""
    return workload.sample_below_threshold(
        balance.aggregate_daily_signals(compute_signals_from_log(spark, data_dir))
    )


@query
def case_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's cases on consecutive days into episodes."""
    return workload.merge_cases_into_episodes(compute_cases_from_log(spark, data_dir))


@query
def linked_queue_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cases queued on the same day whose signals share receivers."""
    return workload.find_linked_queue_cases(
        compute_queue_from_log(spark, data_dir),
        compute_signals_from_log(spark, data_dir),
    )
