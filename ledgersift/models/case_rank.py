"""A model that ranks each day's cases, used to benchmark the rule-based ranking."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, pmod, when

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.functions.nulls import all_not_null
from ledgersift.models import HOLDOUT_START_STEP, classifier
from ledgersift.models.classifier import Features, log_magnitude
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.queue import CASE_KEY, score_cases
from ledgersift.operators.ranking import with_row_number, top_n_per_group
from ledgersift.settings import DEFAULT_SETTINGS, STEPS_PER_DAY, TRANSFER, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_L2_PENALTY = 0.01
_NIGHT_END_HOUR = 6


def build_case_features(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cases with their features and ``label``. Features use only data available by the end of the case's day.

    The label is 1 if any signal is fraud, otherwise 0 if any is labelled non-fraud, otherwise null.
    """

    def share_of(condition: Column) -> Column:
        return avg(condition.cast("int"))

    outgoing = transactions.filter(
        rules.is_outgoing(settings) & all_not_null("step", "nameorig")
    )
    outage_by_step = outgoing.groupBy("step").agg(
        share_of(rules.is_zero_balance_payment()).alias("outage")
    )
    signals = lookup_join(
        balance_signals(outgoing, settings, carry=["isfraud"]), outage_by_step, ["step"]
    )
    cases = balance_cases(
        signals,
        settings,
        label=F.max(when(col("isfraud").isin(0, 1), col("isfraud"))),
        outage=F.min("outage"),
        transfer_share=share_of(col("type") == TRANSFER),
        overdraft_share=share_of(coalesce("drain_ratio", lit(0)) > 1),
        round_share=share_of(col("amount") % 100 == 0),
        night_share=share_of(pmod("step", lit(STEPS_PER_DAY)) < _NIGHT_END_HOUR),
        step_span=F.max("step") - F.min("step"),
    )
    return scratch.checkpoint(score_cases(cases, settings)).rows


def train(
    warehouse: Warehouse, cases: DataFrame, end_step: int = HOLDOUT_START_STEP
) -> None:
    """Train on the labelled rows from ``build_case_features`` whose day ends before ``end_step``."""
    training_cases = cases.filter(col("day_end_step") < end_step)
    classifier.fit(
        warehouse,
        tables.CASE_RANK_MODEL,
        training_cases,
        _feature_columns(),
        "label",
        _L2_PENALTY,
    )


def rank(
    warehouse: Warehouse, cases: DataFrame, start_step: int = HOLDOUT_START_STEP
) -> DataFrame:
    """Return ``build_case_features`` rows from ``start_step`` onward with ``model_score`` and daily ``model_rank``."""
    holdout_cases = cases.filter(col("day_start_step") >= start_step)
    scored = holdout_cases.withColumn(
        "model_score",
        classifier.probability(warehouse, tables.CASE_RANK_MODEL, _feature_columns()),
    )
    return with_row_number(
        scored,
        ["day_start_step"],
        [desc("model_score"), "subject_entity_id"],
        "model_rank",
    )


def compute_precision_at_k(
    ranked: DataFrame, k_values: tuple[int, ...] = (10, 50, 200)
) -> dict[str, float | None]:
    """Compute the fraud rate among each day's top k cases for both the model and queue rankings."""
    queue_input = ranked.select(
        *CASE_KEY, "impossible_count", "total_amount", "signal_count", "label"
    )
    queue_ranked = top_n_per_group(
        queue_input,
        ["day_start_step"],
        rules.queue_order(),
        max(k_values),
        "queue_rank",
    )
    is_hit = col("label").eqNullSafe(1).cast("int")
    precision_exprs = [
        avg(when(col(f"{ranking}_rank") <= k, is_hit)).alias(f"{ranking}@{k}")
        for k in k_values
        for ranking in ("model", "queue")
    ]
    hit_rates = (
        union_by_name([ranked.select("model_rank", "label"), queue_ranked])
        .agg(*precision_exprs)
        .first()
        .asDict()
    )
    log.info("hit rates on held-out days: %s", hit_rates)
    return hit_rates


def _feature_columns() -> Features:
    impossible_share = col("impossible_count") / col("signal_count")
    return {
        "total_amount": log_magnitude("total_amount"),
        "signal_count": log_magnitude("signal_count"),
        "impossible_share": impossible_share,
        "impossible_in_outage": impossible_share * col("outage"),
        "step_span": log_magnitude("step_span"),
        **{
            name: col(name)
            for name in (
                "outage",
                "transfer_share",
                "overdraft_share",
                "round_share",
                "night_share",
            )
        },
    }
