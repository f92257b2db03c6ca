"""Approximate aggregations using mergeable sketches: a single pass with bounded state per group, regardless of skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from ledgersift.functions import rules
from ledgersift.functions.nulls import all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

PERCENTILES = (50, 75, 90, 95, 99)

# A theta sketch is exact up to 2^14 values and has a standard error of 0.8% beyond that. Unlike HLL, its
# estimate does not depend on row order. Account names are hashed first because the sketch ignores
# empty strings.
_THETA_BITS = 14
_RANK_ACCURACY = 10_000


def approx_distinct_counterparties(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each account's distinct receivers and senders, alongside exact transaction counts."""
    is_sender = col("is_sender")
    payments = transactions.filter(
        rules.is_outgoing(settings) & all_not_null("nameorig", "namedest")
    )
    counterparties = payments.withColumn(
        "is_sender", explode(lit([True, False]))
    ).select(
        when(is_sender, col("nameorig")).otherwise(col("namedest")).alias("account_id"),
        when(is_sender, xxhash64("namedest")).alias("receiver"),
        when(~is_sender, xxhash64("nameorig")).alias("sender"),
    )
    return counterparties.groupBy("account_id").agg(
        count("receiver").alias("sent_count"),
        count("sender").alias("received_count"),
        theta_sketch_estimate(theta_sketch_agg("receiver", _THETA_BITS)).alias(
            "approx_receivers"
        ),
        theta_sketch_estimate(theta_sketch_agg("sender", _THETA_BITS)).alias(
            "approx_senders"
        ),
    )


def approx_amount_quantiles(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of outgoing amounts and amount-to-balance ratios per day and type."""
    measures = create_map(
        lit("AMOUNT"), col("amount"), lit("RATIO"), rules.balance_share()
    )
    group_cols = ["day_start_step", "type", "measure_name"]
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    return (
        transactions.filter(
            rules.is_outgoing(settings) & all_not_null("step") & (col("amount") > 0)
        )
        .withColumn("day_start_step", window_start("step", settings.day_steps))
        .select(
            "day_start_step", "type", explode(measures).alias("measure_name", "value")
        )
        .filter(all_not_null("value"))
        .groupBy(group_cols)
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("by_pct"),
        )
        .select("*", explode("by_pct").alias("pct", "estimate"))
        .select(*group_cols, "pct", "value_count", "estimate")
    )


def approx_heavy_accounts(
    transactions: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every account that sends, or receives, at least ``min_share`` of all transactions.

    One frequent-items sketch per side avoids a shuffle by account. Its error is less than a quarter of
    ``min_share``, so accounts with as little as half that share may also be returned.
    """
    cutoff = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    side_aggregates = [
        struct(
            lit(side).alias("side"),
            count(account_col).alias("side_rows"),
            call_function(
                "approx_top_k", col(account_col), lit(top_k), lit(max_tracked)
            ).alias("top"),
        )
        for side, account_col in (("SENDER", "nameorig"), ("RECEIVER", "namedest"))
    ]
    return (
        transactions.agg(array(*side_aggregates).alias("sides"))
        .select(inline("sides"))
        .select("side", "side_rows", inline("top"))
        .filter(all_not_null("item") & (col("count") >= col("side_rows") * cutoff))
        .select(
            "side",
            col("item").alias("account_id"),
            "side_rows",
            col("count").alias("approx_count"),
        )
    )


def flagged_account_sketches(
    signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one theta sketch of flagged accounts per day, each at most 128 KB."""
    valid_signals = signals.filter(all_not_null("subject_entity_id", "step"))
    return valid_signals.groupBy(
        window_start("step", settings.day_steps).alias("day_start_step")
    ).agg(
        count("*").alias("signal_count"),
        theta_sketch_agg(xxhash64("subject_entity_id"), _THETA_BITS).alias("accounts"),
    )


def rolling_flagged_accounts(
    sketches: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, week_days: int = 7
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct flagged accounts from one sketch per day."""
    cumulative_window = Window.orderBy("day_start_step")
    week_window = cumulative_window.rangeBetween(
        (1 - week_days) * settings.day_steps, 0
    )
    sketch_union = theta_union_agg("accounts", _THETA_BITS)
    return sketches.select(
        "day_start_step",
        "signal_count",
        theta_sketch_estimate("accounts").alias("approx_day"),
        theta_sketch_estimate(sketch_union.over(week_window)).alias("approx_week"),
        theta_sketch_estimate(sketch_union.over(cumulative_window)).alias(
            "approx_to_date"
        ),
    )
