"""Daily incoming and outgoing activity per account, used as context for investigators and as model features."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, max_by, when

from ledgersift.functions import rules
from ledgersift.functions.money import money_sum
from ledgersift.functions.nulls import all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.operators.frames import union_by_name
from ledgersift.settings import DEFAULT_SETTINGS, TRANSFER, RuleSettings

ACCOUNT_DAY_KEY = ["account_id", "day_start_step"]

_ROW_ID_RANGE = Decimal(2**64)


def account_day_profile(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate sent and received counts and amounts per account and day, with the last reported balance."""
    day = window_start("step", settings.day_steps)
    payments = transactions.filter(
        rules.is_outgoing(settings) & all_not_null("nameorig", "namedest", "step")
    )
    receivers = (
        payments.select("nameorig", day, "namedest")
        .toDF(*ACCOUNT_DAY_KEY, "receiver")
        .distinct()
    )
    # Pack the hour and row id into one number; a struct would force Spark to use sort-based aggregation.
    ordering_key = (col("step") % settings.day_steps).cast("int") * _ROW_ID_RANGE + col(
        "tx_rowid"
    )
    aggregations = _total_aggregations()
    activity = union_by_name(
        [
            _explode_account_sides(transactions, settings).withColumn(
                "day_start_step", day
            ),
            receivers,
        ]
    )
    return activity.groupBy(ACCOUNT_DAY_KEY).agg(
        aggregations["sent_count"],
        aggregations["received_count"],
        count_if("pays_out").alias("out_count"),
        aggregations["out_amount"],
        count("receiver").alias("receivers"),
        aggregations["in_amount"],
        aggregations["signal_count"],
        max_by("balance", when(all_not_null("balance"), ordering_key)).alias(
            "closing_balance"
        ),
    )


def compute_account_totals(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the additive measures of ``account_day_profile`` per account, aggregated across all days."""
    return (
        _explode_account_sides(transactions, settings)
        .groupBy("account_id")
        .agg(*_total_aggregations().values())
    )


def _explode_account_sides(
    transactions: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Explode each transaction with a non-null step into a sender row and a receiver row, in a single scan."""
    is_sender = col("is_sender")
    is_outgoing = is_sender & rules.is_outgoing(settings)
    has_positive_amount = col("amount") > 0
    exploded = transactions.filter(all_not_null("step")).withColumn(
        "is_sender", explode(lit([True, False]))
    )
    return exploded.select(
        when(is_sender, col("nameorig")).otherwise(col("namedest")).alias("account_id"),
        "step",
        "tx_rowid",
        "is_sender",
        is_outgoing.alias("pays_out"),
        (is_sender & rules.is_signal(settings)).alias("is_signal"),
        when(is_outgoing & has_positive_amount, col("amount")).alias("paid_out"),
        when(
            ~is_sender & (col("type") == TRANSFER) & has_positive_amount, col("amount")
        ).alias("paid_in"),
        when(is_sender, col("newbalanceorig")).alias("balance"),
    ).filter(all_not_null("account_id"))


def _total_aggregations() -> dict[str, Column]:
    aggregations = {
        "sent_count": count_if("is_sender"),
        "received_count": count_if(~col("is_sender")),
        "out_amount": money_sum("paid_out"),
        "in_amount": money_sum("paid_in"),
        "signal_count": count_if("is_signal"),
    }
    return {name: expr.alias(name) for name, expr in aggregations.items()}
