"""Combined results of the balance, velocity and novelty rules for each account and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from ledgersift.functions import rules
from ledgersift.functions.money import round_to_cents
from ledgersift.functions.nulls import coalesce_zero, all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.patterns import get_first_payments
from ledgersift.operators.queue import CASE_KEY
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.operators.velocity import filter_outgoing, velocity_alerts
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

_RULE_FLAGS = {
    "BALANCE": "by_balance",
    "VELOCITY": "by_velocity",
    "NOVELTY": "by_novelty",
}
_RULE_STRENGTH_COLUMNS = ["balance_score", "velocity_tx", "novel_amount"]


def select_subject_day_measures(
    rows: DataFrame, step: str, settings: RuleSettings, **measures: Column
) -> DataFrame:
    """Project each row to its subject, the day containing its ``step`` column, and the given ``measures``."""
    return rows.filter(all_not_null("subject_entity_id", step)).select(
        "subject_entity_id",
        window_start(step, settings.day_steps).alias("day_start_step"),
        *[measure.alias(name) for name, measure in measures.items()],
    )


def sum_subject_days(*measure_dfs: DataFrame) -> DataFrame:
    """Sum ``select_subject_day_measures`` results by subject and day. One aggregation avoids chained outer joins."""
    unioned = union_by_name(measure_dfs)
    return unioned.groupBy(CASE_KEY).agg(
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in unioned.columns
            if name not in CASE_KEY
        ]
    )


def master_queue(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``top_k`` accounts of each day, ranked by the number of rules fired, then by rule strength."""
    fired_rule_names = [
        when(col(flag), name) for name, flag in sorted(_RULE_FLAGS.items())
    ]
    rule_count = sum(col(flag).cast("int") for flag in _RULE_FLAGS.values())
    order_by = [
        rule_count.desc(),
        *map(desc, _RULE_STRENGTH_COLUMNS),
        "subject_entity_id",
    ]
    queued = top_n_per_group(
        _get_rule_hits(transactions, settings),
        ["day_start_step"],
        order_by,
        settings.top_k,
        "day_rank",
    )
    return queued.select(
        *CASE_KEY,
        "day_rank",
        array_compact(array(*fired_rule_names)).alias("rules_fired"),
        *_RULE_STRENGTH_COLUMNS,
    )


def compute_rule_overlap(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the subject-days on which each combination of rules fires, and how many have labelled fraud."""
    fraud = select_subject_day_measures(
        filter_outgoing(transactions, settings).filter(rules.is_labelled_fraud()),
        "step",
        settings,
        frauds=lit(1),
    )
    combinations = _get_rule_hits(transactions, settings, fraud).groupBy(
        *_RULE_FLAGS.values()
    )
    return combinations.agg(
        count("*").alias("subject_days"),
        count_distinct("subject_entity_id").alias("subjects"),
        count_if(col("frauds") > 0).alias("fraud_subject_days"),
    )


def _get_rule_hits(
    transactions: DataFrame, settings: RuleSettings, *extra_measures: DataFrame
) -> DataFrame:
    """Return the subject-days on which any rule fires, with a flag and a strength for each rule."""
    cases = balance_cases(balance_signals(transactions, settings), settings)
    alerts = velocity_alerts(transactions, settings)
    first_payments = get_first_payments(transactions, settings).filter(
        col("amount") > 0
    )
    totals = sum_subject_days(
        select_subject_day_measures(
            cases,
            "start_step",
            settings,
            cases=lit(1),
            balance_score=rules.priority_score(settings),
        ),
        select_subject_day_measures(
            alerts, "start_step", settings, velocity_tx=col("out_tx_count")
        ),
        select_subject_day_measures(
            first_payments, "step", settings, novel_amount=round_to_cents("amount")
        ),
        *extra_measures,
    )
    return totals.withColumns(
        {
            "by_balance": col("cases") > 0,
            "by_velocity": col("velocity_tx") > 0,
            "by_novelty": (col("novel_amount") > 0)
            & (col("novel_amount") >= settings.min_large_amount),
        }
    ).filter(col("by_balance") | col("by_velocity") | col("by_novelty"))
