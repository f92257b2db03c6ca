"""Triage rules as column expressions, shared by batch jobs, streams and backtests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    try_divide,
    when,
)

from ledgersift.settings import RuleSettings

IMPOSSIBLE = "IMPOSSIBLE_OLD_BALANCE"
DRAINS = "DRAINS_BALANCE"
REASON_CODES = (IMPOSSIBLE, DRAINS)

# Explanations shown to investigators for a queued case.
IMPOSSIBLE_TEXT = (
    "Outgoing TRANSFER/CASH_OUT when old balance was 0 (balance inconsistency)"
)
DRAINS_TEXT = "Multiple outgoing transactions drained most of the available balance"
FALLBACK_TEXT = "Balance anomaly"


def is_outgoing(settings: RuleSettings) -> Column:
    """Check whether a transaction has one of the configured outgoing types."""
    return col("type").isin(*settings.outgoing_types)


def is_labelled_fraud() -> Column:
    """Check whether a transaction is labelled as fraud. Use only for evaluation and training, never in a rule."""
    return col("isfraud").eqNullSafe(1)


def balance_share() -> Column:
    """Return the ratio of the amount to the sender's prior balance, or null if that balance is not positive."""
    return when(col("oldbalanceorg") > 0, try_divide("amount", "oldbalanceorg"))


def is_zero_balance_payment() -> Column:
    """Check whether a transaction sends a positive amount from a reported balance of zero."""
    return (col("oldbalanceorg") == 0) & (col("amount") > 0)


def is_balance_anomaly(drain_ratio: Column | float) -> Column:
    """Check whether a transaction of any type spends from a zero balance or drains the balance."""
    return is_zero_balance_payment() | (balance_share() >= drain_ratio)


def is_signal(settings: RuleSettings) -> Column:
    """Check whether a transaction triggers a balance signal. Never null."""
    return coalesce(
        is_outgoing(settings) & is_balance_anomaly(settings.drain_ratio), lit(False)
    )


def reason_code() -> Column:
    """Return the reason code for a transaction already known to be anomalous."""
    return when(is_zero_balance_payment(), IMPOSSIBLE).otherwise(DRAINS)


def has_impossible_signal() -> Column:
    """Check whether the aggregated signals include a payment from a zero balance."""
    return col("impossible_count") >= 1


def is_case(settings: RuleSettings, amount_threshold: Column | None = None) -> Column:
    """Check whether the aggregated signals qualify for review.

    ``amount_threshold`` overrides ``settings.min_large_amount`` per row.
    """
    is_large = col("total_amount") >= (
        settings.min_large_amount if amount_threshold is None else amount_threshold
    )
    is_suspect = has_impossible_signal() | (col("drain_count") >= settings.min_drains)
    return (col("impossible_count") >= settings.min_impossible) | (
        is_suspect & is_large
    )


def priority_score(settings: RuleSettings) -> Column:
    """Return a case's priority score, exact to the cent. It is displayed with the rank but does not affect it."""
    bonus = has_impossible_signal().cast("long") * settings.impossible_bonus
    return col("total_amount") + (col("signal_count") * settings.signal_weight + bonus)


def severity_order() -> list[Column]:
    """Return the sort keys that order cases by descending severity."""
    return [has_impossible_signal().desc(), desc("total_amount"), desc("signal_count")]


def queue_order() -> list[Column]:
    """Return deterministic sort keys for one day's cases: severity, then subject id as the tiebreaker."""
    return [*severity_order(), asc_nulls_last("subject_entity_id")]


def reason_text() -> Column:
    """Return a case's explanation, based on its signal counts rather than its evidence transaction."""
    repeated_drains = col("drain_count") >= 2
    return (
        when(has_impossible_signal(), IMPOSSIBLE_TEXT)
        .when(repeated_drains, DRAINS_TEXT)
        .otherwise(FALLBACK_TEXT)
    )
