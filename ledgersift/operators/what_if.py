"""What-if analysis of how corrections, late data, duplicates and outages affect the queue.

The old and new queues are computed in one aggregation, where each signal counts toward its listed ``versions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from ledgersift.functions import rules
from ledgersift.functions.nulls import all_not_null
from ledgersift.functions.steps import window_end, window_start
from ledgersift.operators.balance import balance_signals, signal_aggregates
from ledgersift.operators.changes import get_latest_changes, get_upserted_rows
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import Lookup, lookup_join
from ledgersift.operators.quality import compute_signal_rate_drift
from ledgersift.operators.queue import CASE_KEY
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

_OLD, _NEW = "old", "new"
_COMPARED_MEASURES = ["signal_count", "impossible_count", "total_amount"]


def diff_queue_after_corrections(
    transactions: DataFrame,
    corrections: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the cases that enter or leave the queue, or change measures or rank, when corrections are applied."""
    changes = Lookup(get_latest_changes(corrections), ["tx_rowid"])
    original = changes.select("change_id").join(
        balance_signals(transactions, settings), "left"
    )
    corrected = balance_signals(get_upserted_rows(changes.rows), settings)
    signals = union_by_name(
        [
            _restrict_to_version(_OLD, original, all_not_null("change_id")),
            _restrict_to_version(_NEW, corrected),
        ]
    )
    return _diff_queue_versions(signals, settings)


def diff_queue_without_duplicates(
    signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the queue changes that result from deduplicating transactions."""
    content = signals.drop("tx_rowid")
    return _diff_queue_versions(
        union_by_name(
            [
                _restrict_to_version(_OLD, content),
                _restrict_to_version(_NEW, content.distinct()),
            ]
        ),
        settings,
    )


def diff_queue_without_outages(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the queue changes that result from excluding zero-balance signals in hours with a system-wide surge.

    These false positives rank first, so the cases that enter the queue are those displaced by an outage.
    """
    surges = (
        compute_signal_rate_drift(transactions, settings)
        .filter("is_surge")
        .select("step", "is_surge")
    )
    signals = lookup_join(
        balance_signals(transactions, settings), surges, ["step"], "left"
    )
    is_false_positive = col("is_surge") & (col("reason_code") == rules.IMPOSSIBLE)
    return _diff_queue_versions(
        _restrict_to_version(_OLD, signals, is_false_positive), settings
    )


def compare_day_close_queue(
    feed: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each day's queue as of day close with the final queue, to audit late-arriving data."""
    signals = balance_signals(
        feed.filter(all_not_null("step")), settings, carry=["arrival_step"]
    ).distinct()
    is_late = col("arrival_step") > window_end(
        window_start("step", settings.day_steps), settings.day_steps
    )
    return _pivot_queue_versions(
        _restrict_to_version(_NEW, signals, is_late), settings
    ).select(
        *CASE_KEY,
        col("old_day_rank").alias("close_rank"),
        col("old_total_amount").alias("close_total_amount"),
        col("new_day_rank").alias("final_rank"),
        col("new_total_amount").alias("final_total_amount"),
    )


def _restrict_to_version(
    version: str, signals: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Tag signals matching ``condition`` with ``version`` only, and all others with both versions."""
    return signals.withColumn(
        "versions", when(lit(condition), lit([version])).otherwise(lit([_OLD, _NEW]))
    )


def _diff_queue_versions(signals: DataFrame, settings: RuleSettings) -> DataFrame:
    old, new = (
        struct(*[col(f"{version}_{name}").alias(name) for name in _COMPARED_MEASURES])
        for version in (_OLD, _NEW)
    )
    change_type = (
        when(~all_not_null("old_day_rank"), "ENTERED")
        .when(~all_not_null("new_day_rank"), "LEFT")
        .when(old != new, "CHANGED")
        .when(col("old_day_rank") != col("new_day_rank"), "MOVED")
    )
    output_cols = [
        f"{version}_{name}"
        for name in ("day_rank", "signal_count", "total_amount")
        for version in (_OLD, _NEW)
    ]
    cases = _pivot_queue_versions(signals, settings)
    return cases.select(
        *CASE_KEY, change_type.alias("change_type"), *output_cols
    ).filter(all_not_null("change_type"))


def _pivot_queue_versions(signals: DataFrame, settings: RuleSettings) -> DataFrame:
    """Return one row per case queued in either version, with columns named ``<version>_<measure>``."""
    day_start = window_start("step", settings.day_steps)
    cases = (
        signals.select(
            "*", day_start.alias("day_start_step"), explode("versions").alias("version")
        )
        .groupBy("version", *CASE_KEY)
        .agg(*signal_aggregates())
        .filter(rules.is_case(settings))
    )
    queued = top_n_per_group(
        cases,
        ["version", "day_start_step"],
        rules.queue_order(),
        settings.top_k,
        "day_rank",
    )
    return queued.groupBy(CASE_KEY).agg(
        *[
            F.max(when(col("version") == version, col(name))).alias(f"{version}_{name}")
            for version in (_OLD, _NEW)
            for name in ["day_rank", *_COMPARED_MEASURES]
        ]
    )
