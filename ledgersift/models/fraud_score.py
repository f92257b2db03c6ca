"""Fraud scoring for individual outgoing transactions, used to measure how much fraud the balance rule misses."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    greatest,
    least,
    lit,
    pmod,
    sin,
    try_add,
)

from ledgersift import scratch
from ledgersift.functions import rules
from ledgersift.models import HOLDOUT_START_STEP, classifier
from ledgersift.models.classifier import Features, log_magnitude
from ledgersift.operators.joins import lookup_join
from ledgersift.settings import DEFAULT_SETTINGS, STEPS_PER_DAY, TRANSFER, RuleSettings
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_L2_PENALTY = 0.003


def train(
    warehouse: Warehouse,
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    until: int = HOLDOUT_START_STEP,
) -> None:
    """Train the model on labelled outgoing transactions before step ``until``."""
    train_df = _with_zero_balance_share(
        transactions.filter(col("step") < until), settings
    )
    classifier.fit(
        warehouse,
        tables.FRAUD_SCORE_MODEL,
        train_df,
        _feature_columns(settings),
        "isfraud",
        _L2_PENALTY,
    )


def score(
    warehouse: Warehouse,
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    since: int = HOLDOUT_START_STEP,
) -> DataFrame:
    """Compute ``fraud_score`` for outgoing transactions from step ``since`` onward. The label is only passed through."""
    input_df = _with_zero_balance_share(
        transactions.filter(col("step") >= since - 1), settings
    ).filter(col("step") >= since)
    fraud_score = classifier.probability(
        warehouse, tables.FRAUD_SCORE_MODEL, _feature_columns(settings)
    ).alias("fraud_score")
    scored_df = input_df.select(
        "tx_rowid",
        "step",
        rules.is_signal(settings).alias("is_signal"),
        fraud_score,
        "isfraud",
    )
    return scratch.checkpoint(scored_df).rows


def compute_roc_auc(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC of the model and of the rule on the labelled rows returned by ``score``."""
    auc_by_score = classifier.areas_under_roc(
        scored_df, ["fraud_score", "is_signal"], "isfraud"
    )
    log.info("areas under the ROC curve on the held-out days: %s", auc_by_score)
    return auc_by_score


def _with_zero_balance_share(
    transactions: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Add the previous hour's share of zero balances, since zeros are unreliable during a balance source outage."""
    outgoing_df = transactions.filter(rules.is_outgoing(settings))
    outage = avg(rules.is_zero_balance_payment().cast("int")).alias("outage")
    return lookup_join(
        outgoing_df,
        outgoing_df.groupBy(try_add("step", lit(1)).alias("step")).agg(outage),
        ["step"],
        "left",
    )


def _feature_columns(settings: RuleSettings) -> Features:
    balance_share = greatest(rules.balance_share(), lit(0))
    is_zero_balance = rules.is_zero_balance_payment().cast("int")
    hour_angle = pmod("step", lit(STEPS_PER_DAY)) * (2 * math.pi / STEPS_PER_DAY)
    base_features = {
        "amount": log_magnitude("amount"),
        "from_zero": is_zero_balance,
        "from_zero_in_outage": is_zero_balance * col("outage"),
        "drains": balance_share.between(settings.drain_ratio, 1).cast("int"),
        "overdraws": (balance_share > 1).cast("int"),
        "receiver_balance": log_magnitude("oldbalancedest"),
    }
    is_transfer = (col("type") == TRANSFER).cast("int")
    return {
        **base_features,
        **{
            f"transfer_{name}": value * is_transfer
            for name, value in base_features.items()
        },
        "is_transfer": is_transfer,
        "is_large": col("amount") >= settings.min_large_amount,
        "is_round": col("amount") % 100 == 0,
        "balance_share": least(balance_share, lit(1)),
        "empties": balance_share == 1,
        "outage": col("outage"),
        "clock_sine": sin(hour_angle),
        "clock_cosine": cos(hour_angle),
    }
