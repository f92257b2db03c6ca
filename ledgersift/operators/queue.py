"""The daily review queue: each day's most severe cases, with evidence and an explanation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from ledgersift.functions import rules
from ledgersift.functions.steps import enclosing_window_start
from ledgersift.operators.joins import Lookup, StoredLookup
from ledgersift.operators.ranking import (
    first_per_group,
    with_row_number,
    top_n_per_group,
)
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

CASE_KEY = ["subject_entity_id", "day_start_step"]
CASE_MEASURES = ["signal_count", "total_amount", "impossible_count", "drain_count"]
QUEUE_COLUMNS = [
    *CASE_KEY,
    "day_end_step",
    *CASE_MEASURES,
    "priority_score",
    "day_rank",
]

_EVIDENCE_FIELDS = ["step", "type", "amount", "namedest", "reason_code", "drain_ratio"]


def score_cases(
    cases: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``priority_score`` and rename the step columns to match the queue schema."""
    renamed = cases.withColumnsRenamed(
        {"start_step": "day_start_step", "end_step": "day_end_step"}
    )
    return renamed.withColumn("priority_score", rules.priority_score(settings))


def daily_queue(
    cases: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top_k`` most severe cases per day with their ``day_rank``."""
    scored = score_cases(cases, settings)
    queued = top_n_per_group(
        scored, ["day_start_step"], rules.queue_order(), settings.top_k, "day_rank"
    )
    return queued.select(*QUEUE_COLUMNS, *carry)


def rank_all_cases(
    cases: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every case and add its ``day_rank`` without applying the ``top_k`` limit."""
    return with_row_number(
        score_cases(cases, settings),
        ["day_start_step"],
        rules.queue_order(),
        "day_rank",
    )


def queued_accounts(queue: DataFrame) -> DataFrame:
    """Return the distinct ``account_id`` values queued on any day, with an ``is_queued`` flag for outer joins."""
    return queue.select(
        col("subject_entity_id").alias("account_id"), lit(True).alias("is_queued")
    ).distinct()


def with_enclosing_day(df: DataFrame, settings: RuleSettings) -> DataFrame:
    """Add the ``day_start_step`` of the case window that contains each row's step."""
    return df.withColumn(
        "day_start_step", enclosing_window_start("step", settings.day_steps)
    )


def enrich_queue(
    queue: DataFrame,
    signals: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    is_stored: bool = False,
) -> DataFrame:
    """Enrich each queued case with its largest signal and a reason text, breaking ties by lowest ``tx_rowid``.

    Cases with a null subject or day have no evidence and are dropped; the rest keep their rank. If ``is_stored``
    is true, the queue is read directly; otherwise it is checkpointed first.
    """
    queue_lookup = (StoredLookup if is_stored else Lookup)(
        queue.select(QUEUE_COLUMNS), CASE_KEY
    )
    candidates = with_enclosing_day(signals, settings).select(
        *CASE_KEY, "tx_rowid", *_EVIDENCE_FIELDS
    )
    largest_signals = first_per_group(
        queue_lookup.narrow(candidates), CASE_KEY, [desc("amount"), "tx_rowid"]
    )
    return queue_lookup.join(largest_signals).select(
        *CASE_KEY,
        "day_end_step",
        "day_rank",
        "priority_score",
        *CASE_MEASURES,
        *[col(name).alias(f"evidence_{name}") for name in _EVIDENCE_FIELDS],
        rules.reason_text().alias("primary_reason_text"),
    )
