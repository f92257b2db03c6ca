"""Backtests of the rules against many parameter sets at once.

Parameters are passed as columns: each transaction is joined on its type to the sets that treat that type as
outgoing. The transaction log is scanned once regardless of the number of sets, and no stored table is modified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.nulls import coalesce_zero
from ledgersift.functions.steps import window_start
from ledgersift.operators.balance import to_signals, signal_aggregates
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import Lookup
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings


def balance_settings_backtest(
    transactions: DataFrame,
    parameter_sets: DataFrame,
    defaults: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count signals, cases, queued cases and queued cases with fraud under each parameter set."""
    params_df = _fill_defaults_and_validate(
        parameter_sets,
        defaults,
        ["drain_ratio", "day_steps", "top_k"],
        ["min_large_amount"],
    )
    type_lookup = Lookup(
        _explode_outgoing_types(params_df),
        ["type"],
        deepest=F.max("top_k"),
        lowest_ratio=F.min("drain_ratio"),
    )
    max_top_k = type_lookup.metrics["deepest"] or 1
    min_drain_ratio = type_lookup.metrics["lowest_ratio"] or 1.0

    candidates_df = type_lookup.join(
        transactions.filter(rules.is_balance_anomaly(min_drain_ratio))
    )
    flagged_df = candidates_df.filter(rules.is_balance_anomaly(col("drain_ratio")))
    signals = to_signals(
        flagged_df,
        carry=["setting_id", "day_steps", "min_large_amount", "top_k", "isfraud"],
    )
    day = window_start("step", col("day_steps")).alias("day")
    daily_totals_df = signals.groupBy("setting_id", "subject_entity_id", day).agg(
        *signal_aggregates(),
        bool_or(rules.is_labelled_fraud()).alias("is_hit"),
        F.max("min_large_amount").alias("min_large_amount"),
        F.max("top_k").alias("top_k"),
    )
    # Rows that do not qualify as cases only need their signal count downstream, which keeps the spooled table narrow.
    case_struct = when(
        rules.is_case(defaults, col("min_large_amount")),
        struct(
            "day",
            "subject_entity_id",
            "total_amount",
            "impossible_count",
            "is_hit",
            "top_k",
        ),
    )
    daily_totals_df = scratch.spool(
        daily_totals_df.select("setting_id", "signal_count", case_struct.alias("case"))
    ).rows

    is_case = col("case").isNotNull()
    cases = daily_totals_df.filter(is_case).select(
        "setting_id", "signal_count", "case.*"
    )
    ranked_df = top_n_per_group(
        cases, ["setting_id", "day"], rules.queue_order(), max_top_k, "day_rank"
    )
    queued_df = ranked_df.filter(col("day_rank") <= col("top_k")).select(
        "setting_id", "is_hit"
    )
    counts_df = (
        union_by_name(
            [
                daily_totals_df.select(
                    "setting_id", "signal_count", is_case.alias("is_case")
                ),
                queued_df,
            ]
        )
        .groupBy("setting_id")
        .agg(
            F.sum("signal_count").alias("signals"),
            count_if("is_case").alias("cases"),
            count("is_hit").alias("queued_cases"),
            count_if("is_hit").alias("queued_hits"),
        )
    )
    return _join_counts_to_sets(params_df, counts_df)


def velocity_settings_backtest(
    transactions: DataFrame,
    parameter_sets: DataFrame,
    defaults: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count alerts, alerted subjects, alerts with fraud and peak transactions per window under each parameter set."""
    params_df = _fill_defaults_and_validate(
        parameter_sets, defaults, ["velocity_window", "velocity_min_tx"]
    )
    # Parameter sets that differ only in their threshold share one window aggregation.
    variants_df = scratch.checkpoint(
        params_df.groupBy("is_valid", "outgoing_types", "velocity_window").agg(
            F.min("setting_id").alias("variant"),
            collect_list(struct("setting_id", "velocity_min_tx")).alias("thresholds"),
        )
    ).rows
    type_lookup = Lookup(
        _explode_outgoing_types(variants_df).select(
            "type", "variant", "velocity_window"
        ),
        ["type"],
    )
    window_counts_df = (
        type_lookup.join(transactions)
        .groupBy("variant", "nameorig", window_start("step", col("velocity_window")))
        .agg(
            count("*").alias("out_tx_count"),
            bool_or(rules.is_labelled_fraud()).alias("has_fraud"),
        )
    )
    is_alert = col("out_tx_count") >= col("velocity_min_tx")
    counts_df = (
        Lookup(variants_df.select("variant", inline("thresholds")), ["variant"])
        .join(window_counts_df)
        .groupBy("setting_id")
        .agg(
            count_if(is_alert).alias("alerts"),
            count_distinct(when(is_alert, col("nameorig"))).alias("subjects"),
            count_if(is_alert & col("has_fraud")).alias("fraud_alerts"),
            F.max("out_tx_count").alias("peak_out_tx"),
        )
    )
    return _join_counts_to_sets(params_df, counts_df)


def _fill_defaults_and_validate(
    parameter_sets: DataFrame,
    defaults: RuleSettings,
    positive_cols: Sequence[str],
    other_cols: Sequence[str] = (),
) -> DataFrame:
    """Fill null parameters from ``defaults``. A set is valid if all ``positive_cols`` are greater than 0."""
    outgoing_types = coalesce("outgoing_types", lit(list(defaults.outgoing_types)))
    return parameter_sets.select(
        "setting_id",
        sort_array(array_distinct(array_compact(outgoing_types))).alias(
            "outgoing_types"
        ),
        *[
            coalesce(name, lit(getattr(defaults, name))).alias(name)
            for name in [*positive_cols, *other_cols]
        ],
    ).withColumn("is_valid", least(*positive_cols) > 0)


def _explode_outgoing_types(params_df: DataFrame) -> DataFrame:
    return (
        params_df.filter("is_valid")
        .withColumn("type", explode("outgoing_types"))
        .drop("outgoing_types", "is_valid")
    )


def _join_counts_to_sets(params_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left-join counts to parameter sets, with zeros for valid sets without matches and nulls for invalid sets."""
    count_cols = [
        when(col("is_valid"), coalesce_zero(name)).alias(name)
        for name in counts_df.columns[1:]
    ]
    return params_df.join(counts_df, "setting_id", "left").select(
        "setting_id", "is_valid", *count_cols
    )
