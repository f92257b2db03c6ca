"""Evaluation of the rules and the queue against fraud labels. The rules themselves never read labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.nulls import coalesce_false, coalesce_zero, all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.frames import create_single_row_df, union_by_name
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.master import select_subject_day_measures, sum_subject_days
from ledgersift.operators.queue import CASE_KEY, daily_queue, rank_all_cases
from ledgersift.operators.velocity import filter_outgoing, velocity_alerts
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

QUEUE_DEPTHS = (10, 50, 100, 200)

_MAX_DEPTH_DOUBLINGS = 40


def label_cases(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the balance cases with ``is_hit``: whether any of their signals is labelled as fraud."""
    signals = balance_signals(transactions, settings, carry=["isfraud"])
    return balance_cases(signals, settings, is_hit=bool_or(rules.is_labelled_fraud()))


def compute_hit_rate_at_k(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    depths: Sequence[int] = QUEUE_DEPTHS,
) -> DataFrame:
    """Compute the share of the top k queued cases that contain fraud (precision at k), per day and depth."""
    queue_df = daily_queue(
        label_cases(transactions, settings), settings, carry=["is_hit"]
    ).filter(all_not_null(*CASE_KEY))
    is_in_top_k = col("day_rank") <= col("top_k")
    return (
        queue_df.withColumn("top_k", explode(lit(sorted(set(depths)))))
        .groupBy("day_start_step", "top_k")
        .agg(
            count_if(is_in_top_k).alias("cases"),
            count_if(is_in_top_k & col("is_hit")).alias("hits"),
        )
        .withColumn("hit_rate", try_divide("hits", "cases"))
    )


def compute_queue_depth_curve(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    smallest: int = 25,
) -> DataFrame:
    """Count reviewed cases and fraud hits as the daily cap doubles from ``smallest``, for team capacity planning.

    The curve ends at the first depth that covers every case. ``added_hit_rate`` is the marginal hit rate: the
    share of fraud among the cases added since the previous depth.
    """
    ranked_df = rank_all_cases(label_cases(transactions, settings), settings)
    depths = lit([smallest << doublings for doublings in range(_MAX_DEPTH_DOUBLINGS)])
    min_depth = array_min(
        F.filter(depths, lambda depth: depth >= col("day_rank"))
    ).alias("top_k")
    marginal_df = ranked_df.groupBy(min_depth).agg(
        count("*").alias("cases"), count_if("is_hit").alias("hits")
    )
    depth_window = Window.orderBy("top_k")
    cumulative_cases = F.sum("cases").over(depth_window)
    cumulative_hits = F.sum("hits").over(depth_window)
    total_hits = F.sum("hits").over(
        depth_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return marginal_df.select(
        "top_k",
        cumulative_cases.alias("queued_cases"),
        cumulative_hits.alias("queued_hits"),
        (col("hits") / col("cases")).alias("added_hit_rate"),
        try_divide(cumulative_hits, total_hits).alias("case_recall"),
    )


def compute_rule_precision_recall(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute confusion matrices for velocity alerts, signals, cases and the queue, over labelled sender-days."""
    one = lit(1)
    flags = {
        "labels": col("isfraud").isin(0, 1),
        "frauds": rules.is_labelled_fraud(),
        "SIGNAL": rules.is_signal(settings),
    }
    indicator_cols = {name: flag.cast("int") for name, flag in flags.items()}
    cases = scratch.checkpoint(
        balance_cases(balance_signals(transactions, settings), settings)
    ).rows
    sender_days_df = sum_subject_days(
        select_subject_day_measures(
            filter_outgoing(transactions, settings), "step", settings, **indicator_cols
        ),
        select_subject_day_measures(
            velocity_alerts(transactions, settings),
            "start_step",
            settings,
            VELOCITY=one,
        ),
        select_subject_day_measures(cases, "start_step", settings, CASE=one),
        select_subject_day_measures(
            daily_queue(cases, settings), "day_start_step", settings, QUEUE=one
        ),
    ).filter(col("labels") > 0)
    matrices = [
        _confusion_matrix(name) for name in ("VELOCITY", "SIGNAL", "CASE", "QUEUE")
    ]
    true_pos = col("true_pos")
    return (
        sender_days_df.agg(array(*matrices).alias("matrices"))
        .select(inline("matrices"))
        .withColumn("rule_precision", try_divide(true_pos, true_pos + col("false_pos")))
        .withColumn("rule_recall", try_divide(true_pos, true_pos + col("false_neg")))
    )


def build_missed_fraud_funnel(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the detection funnel stage and case rank for each fraudulent transaction."""
    ranked_df = rank_all_cases(label_cases(transactions, settings), settings).filter(
        "is_hit"
    )
    fraud_df = transactions.filter(rules.is_labelled_fraud()).select(
        "tx_rowid",
        col("nameorig").alias("subject_entity_id"),
        window_start("step", settings.day_steps).alias("day_start_step"),
        "step",
        "amount",
        coalesce_false(rules.is_outgoing(settings)).alias("is_outgoing"),
        rules.is_signal(settings).alias("is_signal"),
    )
    stage = (
        when(~col("is_outgoing"), "NOT_OUTGOING")
        .when(~col("is_signal"), "NO_SIGNAL")
        .when(~all_not_null("day_rank"), "NO_CASE")
        .when(col("day_rank") > settings.top_k, "OVER_CAP")
        .otherwise("QUEUED")
    )
    return lookup_join(
        fraud_df,
        ranked_df.select(*CASE_KEY, "day_rank"),
        CASE_KEY,
        "left",
        match_nulls=True,
    ).select(
        "tx_rowid",
        "subject_entity_id",
        "step",
        "amount",
        stage.alias("stage"),
        when(col("is_signal"), col("day_rank")).alias("day_rank"),
    )


def compute_drain_ratio_curve(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    min_pct: int = 50,
    max_pct: int = 100,
) -> DataFrame:
    """Count drain signals and fraud hits at each threshold, using a single histogram of the ratios."""
    ratios_df = filter_outgoing(transactions, settings).select(
        rules.balance_share().alias("ratio"), "isfraud"
    )
    clamped_ratio = greatest(least("ratio", lit(max_pct / 100)), lit(0))
    # Multiplying by 100 can round across a threshold, so recheck the nearest one with the comparison the rule uses.
    nearest_pct = rint(clamped_ratio * 100)
    highest_met_pct = (
        when(clamped_ratio >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    histogram_df = (
        ratios_df.filter(all_not_null("ratio"))
        .groupBy(highest_met_pct.alias("highest_met"), "isfraud")
        .count()
    )
    empty_bin_df = create_single_row_df(transactions.sparkSession, count=0)

    def count_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("count"))))

    meets_threshold = col("highest_met") >= col("threshold_pct")
    true_pos = count_where(meets_threshold & rules.is_labelled_fraud())
    return (
        union_by_name([histogram_df, empty_bin_df])
        .withColumn("threshold_pct", explode(sequence(lit(min_pct), lit(max_pct))))
        .groupBy("threshold_pct")
        .agg(
            count_where(meets_threshold).alias("signals"),
            true_pos.alias("fraud_signals"),
            count_where(meets_threshold & (col("isfraud") == 0)).alias("clean_signals"),
            try_divide(true_pos, count_where(rules.is_labelled_fraud())).alias(
                "fraud_recall"
            ),
        )
    )


def _confusion_matrix(rule_name: str) -> Column:
    is_flagged = col(rule_name) > 0
    is_positive = col("frauds") > 0
    return struct(
        lit(rule_name).alias("rule_name"),
        count_if(is_flagged & is_positive).alias("true_pos"),
        count_if(is_flagged & ~is_positive).alias("false_pos"),
        count_if(~is_flagged & is_positive).alias("false_neg"),
        count_if(~is_flagged & ~is_positive).alias("true_neg"),
    )
