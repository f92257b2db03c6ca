"""The balance rule: flag suspicious transactions and aggregate them into one case per account and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ledgersift.functions import rules
from ledgersift.functions.money import money_sum
from ledgersift.functions.steps import window_end, window_start
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings


def balance_signals(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Flag outgoing transactions that spend from a zero balance or drain most of the balance.

    Uses only a filter and a projection, so it needs no shuffle and supports streaming DataFrames. ``carry`` lists
    additional columns to pass through.
    """
    flagged_df = transactions.filter(
        rules.is_outgoing(settings) & rules.is_balance_anomaly(settings.drain_ratio)
    )
    return to_signals(flagged_df, carry)


def to_signals(flagged_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Project transactions already flagged as anomalous to the signal schema."""
    return flagged_df.select(
        "tx_rowid",
        "step",
        "type",
        "amount",
        col("nameorig").alias("subject_entity_id"),
        "namedest",
        "oldbalanceorg",
        "newbalanceorig",
        rules.reason_code().alias("reason_code"),
        rules.balance_share().alias("drain_ratio"),
        *carry,
    )


def signal_aggregates() -> list[Column]:
    """Return the aggregate expressions over signals that are used to evaluate a case."""
    return [
        count("*").alias("signal_count"),
        money_sum("amount").alias("total_amount"),
        F.max("drain_ratio").alias("max_drain_ratio"),
        count_if(col("reason_code") == rules.IMPOSSIBLE).alias("impossible_count"),
        count_if(col("reason_code") == rules.DRAINS).alias("drain_count"),
    ]


def aggregate_daily_signals(
    signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, **measures: Column
) -> DataFrame:
    """Aggregate signals per subject and day, without filtering to cases. ``measures`` are additional aggregates."""
    day_start = window_start("step", settings.day_steps).alias("start_step")
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]
    return with_end_step(
        signals.groupBy("subject_entity_id", day_start).agg(
            *signal_aggregates(), *extra_aggs
        ),
        settings,
    )


def with_end_step(daily_totals_df: DataFrame, settings: RuleSettings) -> DataFrame:
    """Add ``end_step`` next to ``start_step``. Applied after aggregation to keep it out of the shuffle key."""
    key_cols = ["subject_entity_id", "start_step"]
    end_step = window_end("start_step", settings.day_steps).alias("end_step")
    return daily_totals_df.select(
        *key_cols,
        end_step,
        *[name for name in daily_totals_df.columns if name not in key_cols],
    )


def balance_cases(
    signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, **measures: Column
) -> DataFrame:
    """Return the daily aggregates that qualify as cases for review. Null subjects and days also form groups."""
    return aggregate_daily_signals(signals, settings, **measures).filter(
        rules.is_case(settings)
    )
