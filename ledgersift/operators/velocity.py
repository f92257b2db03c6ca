"""Velocity rules that detect many outgoing transactions in a short time.

All rules pre-aggregate before shuffling. Per-account windows run over hourly counts, so even a hot account
contributes at most one row to a task for each hour in the log.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from ledgersift.functions import rules
from ledgersift.functions.nulls import coalesce_false, all_not_null
from ledgersift.functions.steps import window_end, window_start
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

PROFILE_WINDOWS = (4, 12, 24)


def filter_outgoing(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter to outgoing transactions and rename the sender column to ``subject_entity_id``."""
    return transactions.filter(rules.is_outgoing(settings)).withColumnRenamed(
        "nameorig", "subject_entity_id"
    )


def velocity_alerts(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return an alert for each sender and tumbling window with at least ``velocity_min_tx`` outgoing transactions."""
    return build_alerts_from_counts(
        count_outgoing_per_window(transactions, settings), settings
    )


def count_outgoing_per_window(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count outgoing transactions per sender and tumbling window."""
    start_step = window_start("step", settings.velocity_window).alias("start_step")
    grouped = filter_outgoing(transactions, settings).groupBy(
        "subject_entity_id", start_step
    )
    return grouped.agg(count("*").alias("out_tx_count"))


def build_alerts_from_counts(counts: DataFrame, settings: RuleSettings) -> DataFrame:
    """Build alerts from the counts per subject and ``start_step`` that reach ``velocity_min_tx``."""
    end_step = window_end("start_step", settings.velocity_window).alias("end_step")
    alerts = counts.filter(col("out_tx_count") >= settings.velocity_min_tx)
    return alerts.select("subject_entity_id", "start_step", end_step, "out_tx_count")


def compute_sliding_velocity_alerts(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the velocity rule to a sliding window ending at each of a sender's active hours.

    ``in_fixed_alert`` is false for bursts that tumbling windows miss because they span a window boundary.
    """
    window_size = settings.velocity_window
    hourly_counts = (
        filter_outgoing(transactions, settings)
        .filter(all_not_null("subject_entity_id", "step"))
        .groupBy("subject_entity_id", "step")
        .agg(count("*").alias("tx_count"))
        .withColumn("window", window_start("step", window_size))
    )
    sender_window = Window.partitionBy("subject_entity_id")
    tx_total = F.sum("tx_count")
    # Tumbling window bounds extend forward from the start, so a negative step falls within the previous window.
    current_count, previous_count = (
        tx_total.over(sender_window.orderBy("window").rangeBetween(offset, offset))
        for offset in (0, -window_size)
    )
    tumbling_count = when(col("window") <= col("step"), current_count).otherwise(
        previous_count
    )
    return hourly_counts.select(
        "subject_entity_id",
        col("step").alias("end_step"),
        (col("step") - (window_size - 1)).alias("start_step"),
        tx_total.over(
            sender_window.orderBy("step").rangeBetween(1 - window_size, 0)
        ).alias("out_tx_count"),
        coalesce_false(tumbling_count >= settings.velocity_min_tx).alias(
            "in_fixed_alert"
        ),
    ).filter(col("out_tx_count") >= settings.velocity_min_tx)


def profile_velocity_peaks(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    window_sizes: Sequence[int] = PROFILE_WINDOWS,
) -> DataFrame:
    """Build a histogram of outgoing transaction counts per sender window, for each window size.

    ``windows_at_least`` is the number of alerts a given threshold would raise, which shows whether the rule
    can fire on this log at all.
    """
    bucket_start = window_start("step", math.gcd(*window_sizes)).alias("step")
    histogram = (
        filter_outgoing(transactions, settings)
        .groupBy("subject_entity_id", bucket_start)
        .agg(count("*").alias("tx_count"))
        .repartition("subject_entity_id")
        .withColumn("window_steps", explode(lit(sorted(set(window_sizes)))))
        .groupBy(
            "subject_entity_id",
            "window_steps",
            window_start("step", col("window_steps")),
        )
        .agg(F.sum("tx_count").alias("out_tx_count"))
        .groupBy("window_steps", "out_tx_count")
        .agg(count("*").alias("subject_windows"))
    )
    # n rows yield fewer than sqrt(2n) distinct counts, so each window partition stays small.
    descending_window = Window.partitionBy("window_steps").orderBy(desc("out_tx_count"))
    return histogram.withColumn(
        "windows_at_least", F.sum("subject_windows").over(descending_window)
    )
