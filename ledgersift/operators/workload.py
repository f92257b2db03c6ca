"""Analysis of how the queue's cap and ranking affect the review team's workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    least,
    lit,
    max_by,
    row_number,
    sha2,
    when,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.money import money_sum
from ledgersift.functions.nulls import all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.operators.joins import Lookup, lookup_join
from ledgersift.operators.queue import (
    CASE_KEY,
    daily_queue,
    rank_all_cases,
    score_cases,
)
from ledgersift.operators.ranking import with_row_number, top_n_per_group
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

AUDIT_SAMPLE_SIZE = 20


def with_queue_rank(
    cases: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all cases with their ``day_rank``, which is null for cases that are not queued."""
    cases = scratch.checkpoint(cases).rows
    ranks = daily_queue(cases, settings).select(*CASE_KEY, "day_rank")
    return lookup_join(
        score_cases(cases, settings), ranks, CASE_KEY, "left", match_nulls=True
    )


def compute_daily_queue_overflow(
    cases: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the daily count and total amount of cases excluded from review by the queue cap."""
    is_overflow = col("day_rank").isNull()
    overflow_amount = when(is_overflow, col("total_amount"))
    cases_by_day = with_queue_rank(cases, settings).groupBy("day_start_step")
    return cases_by_day.agg(
        count("*").alias("cases"),
        count("day_rank").alias("queued_cases"),
        count_if(is_overflow).alias("cut_cases"),
        money_sum(overflow_amount).alias("cut_amount"),
        count_if(is_overflow & rules.has_impossible_signal()).alias(
            "cut_impossible_cases"
        ),
        max_by("total_amount", "day_rank").alias("last_queued_amount"),
        F.max(overflow_amount).alias("largest_cut_amount"),
    )


def rank_score_disagreement(
    cases: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cases whose queue position would change if they were ranked by priority score."""
    score_order = [desc("priority_score"), "day_rank"]
    ranked = with_row_number(
        rank_all_cases(cases, settings), ["day_start_step"], score_order, "score_rank"
    )
    is_queued, would_be_queued = (
        col(rank_col) <= settings.top_k for rank_col in ("day_rank", "score_rank")
    )
    return ranked.filter(
        (col("day_rank") != col("score_rank")) & (is_queued | would_be_queued)
    ).select(
        *CASE_KEY,
        "signal_count",
        "total_amount",
        "priority_score",
        "day_rank",
        "score_rank",
        (is_queued != would_be_queued).alias("crosses_cap"),
    )


def sample_below_threshold(
    daily_totals: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    sample_size: int = AUDIT_SAMPLE_SIZE,
) -> DataFrame:
    """Sample ``sample_size`` flagged accounts per day below the case thresholds, to audit for false negatives.

    Sampling selects the smallest SHA-256 hashes of ``<subject>|<day>``, so an auditor can reproduce it anywhere.
    """
    # Derive signal_count so the sample and population sizes need the same aggregates, which Spark then computes once.
    signal_count = (col("impossible_count") + col("drain_count")).alias("signal_count")
    population = daily_totals.filter(
        all_not_null("subject_entity_id", "start_step") & ~rules.is_case(settings)
    ).select(
        "subject_entity_id",
        col("start_step").alias("day_start_step"),
        signal_count,
        "total_amount",
    )
    hashed = population.withColumn("draw", sha2(concat_ws("|", *CASE_KEY), 256))
    sample = top_n_per_group(
        hashed, ["day_start_step"], ["draw"], sample_size, "sample_rank"
    )
    population_sizes = population.groupBy("day_start_step").agg(
        count("*").alias("day_population")
    )
    weight = col("day_population") / least("day_population", lit(sample_size))
    return sample.join(population_sizes, "day_start_step").select(
        *CASE_KEY,
        "sample_rank",
        "signal_count",
        "total_amount",
        "day_population",
        weight.alias("sample_weight"),
    )


def merge_cases_into_episodes(
    cases: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge a subject's cases on consecutive days into one episode, so they need only one review."""
    subject_window = Window.partitionBy("subject_entity_id")
    # Gaps and islands: the day minus its scaled row number is constant over consecutive days, identifying the episode.
    episode_key = (
        col("day_start_step")
        - row_number().over(subject_window.orderBy("day_start_step"))
        * settings.day_steps
    )
    aggregates = {
        "case_days": count("*"),
        "signal_count": F.sum("signal_count"),
        "total_amount": F.sum("total_amount"),
        "queued_days": count("day_rank"),
        "best_day_rank": F.min("day_rank"),
    }
    episodes = (
        with_queue_rank(cases, settings)
        .filter(all_not_null(*CASE_KEY))
        .withColumn("run", episode_key)
        .groupBy("subject_entity_id", "run")
        .agg(
            F.min("day_start_step").alias("first_day_step"),
            F.max("day_start_step").alias("last_day_step"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )
    episode_no = (
        row_number()
        .over(subject_window.orderBy("first_day_step"))
        .cast("long")
        .alias("episode_no")
    )
    return episodes.select(
        "subject_entity_id", "first_day_step", "last_day_step", episode_no, *aggregates
    )


def find_linked_queue_cases(
    queue: DataFrame, signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find pairs of same-day queued cases that share a receiver, so both can be assigned to one investigator.

    The self-join covers only queued cases, so even a hot receiver links at most ``top_k`` cases per day.
    """
    queue_lookup = Lookup(queue.select(*CASE_KEY, "day_rank"), CASE_KEY)
    signals_with_day = signals.filter(all_not_null("namedest")).withColumn(
        "day_start_step", window_start("step", settings.day_steps)
    )
    totals = (
        queue_lookup.narrow(signals_with_day)
        .groupBy(*CASE_KEY, "namedest")
        .agg(money_sum("amount").alias("paid"))
    )
    payments = scratch.checkpoint(queue_lookup.join(totals)).rows
    left, right = (
        payments.withColumnsRenamed(
            {
                "subject_entity_id": f"subject_{s}",
                "day_rank": f"rank_{s}",
                "paid": f"paid_{s}",
            }
        )
        for s in "ab"
    )
    return (
        left.join(right, ["day_start_step", "namedest"])
        .filter(col("subject_a") < col("subject_b"))
        .groupBy("day_start_step", "subject_a", "subject_b", "rank_a", "rank_b")
        .agg(
            count("*").alias("shared_receivers"),
            F.min("namedest").alias("first_shared_receiver"),
            F.sum(col("paid_a") + col("paid_b")).alias("shared_amount"),
        )
    )
