"""Arrival-time metrics for the live feed: record timeliness and case detection latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_subtract

from ledgersift.functions import rules
from ledgersift.functions.nulls import coalesce_false, coalesce_zero, all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.operators.balance import signal_aggregates
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.queue import CASE_KEY, CASE_MEASURES
from ledgersift.operators.ranking import first_per_group
from ledgersift.settings import DEFAULT_SETTINGS, STEPS_PER_DAY, RuleSettings

ALLOWED_DELAY = STEPS_PER_DAY


def arrival_delay() -> Column:
    """Return the delay in steps from event time to arrival; negative if the sender's clock is ahead."""
    return try_subtract("arrival_step", "step")


def is_on_time() -> Column:
    """Return whether a row arrived on time. Depends only on the row, not on processing order. Never null."""
    return coalesce_false(arrival_delay().between(0, ALLOWED_DELAY))


def feed_health(
    deliveries: DataFrame, first_deliveries: DataFrame, *previous_results: DataFrame
) -> DataFrame:
    """Count deliveries, and transactions by delay category, per arrival hour, merging in ``previous_results``."""
    categories = {
        "tx_count": lit(True),
        "on_time": is_on_time(),
        "too_late": arrival_delay() > ALLOWED_DELAY,
        "too_early": arrival_delay() < 0,
        "no_step": col("step").isNull(),
    }
    classified_df = first_deliveries.select(
        "arrival_step",
        *[flag.cast("long").alias(name) for name, flag in categories.items()],
        arrival_delay().alias("max_delay"),
    )
    combined_df = union_by_name(
        [
            deliveries.select("arrival_step", lit(1).alias("deliveries")),
            classified_df,
            *previous_results,
        ]
    )
    totals = [
        coalesce_zero(F.sum(name)).alias(name) for name in ["deliveries", *categories]
    ]
    return combined_df.groupBy("arrival_step").agg(
        *totals, F.max("max_delay").alias("max_delay")
    )


def find_case_openings(
    signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the arrival hour at which each case first met the rule, with its running signal totals at that time."""
    hourly_df = (
        signals.filter(all_not_null("subject_entity_id", "step"))
        .groupBy(
            "subject_entity_id",
            window_start("step", settings.day_steps).alias("day_start_step"),
            "arrival_step",
        )
        .agg(*signal_aggregates(), F.min("step").alias("first_step"))
    )
    cumulative_window = Window.partitionBy(CASE_KEY).orderBy("arrival_step")
    running_totals_df = hourly_df.select(
        *CASE_KEY,
        col("arrival_step").alias("opened_step"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in CASE_MEASURES],
        try_subtract("arrival_step", F.min("first_step").over(cumulative_window)).alias(
            "detection_delay"
        ),
    )
    return first_per_group(
        running_totals_df.filter(rules.is_case(settings)), CASE_KEY, ["opened_step"]
    ).drop("drain_count")
