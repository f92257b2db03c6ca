"""Batch drill-down from queued cases to their underlying transactions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    sort_array,
    struct,
    when,
)

from ledgersift.functions import rules
from ledgersift.functions.money import money_sum
from ledgersift.functions.nulls import coalesce_false, coalesce_zero, all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.functions.text import strip, parse_integer
from ledgersift.operators.joins import Lookup, lookup_join
from ledgersift.operators.queue import CASE_KEY, QUEUE_COLUMNS, with_enclosing_day
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.operators.velocity import filter_outgoing
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

log = logging.getLogger(__name__)

FOUND = "FOUND"
NOT_QUEUED = "NOT_QUEUED"
INVALID = "INVALID"

_MAX_CASES_IN_WARNING = 20
_CONTEXT_FIELDS = [
    "tx_rowid",
    "step",
    "type",
    "amount",
    "namedest",
    "oldbalanceorg",
    "newbalanceorig",
]
_EVIDENCE_FIELDS = [*_CONTEXT_FIELDS, "reason_code", "drain_ratio"]


def with_case_key(requests: DataFrame) -> DataFrame:
    """Parse the case key (subject and day) from the investigator's raw input."""
    return requests.withColumns(
        {
            "subject_entity_id": strip("subject_text"),
            "day_start_step": parse_integer("day_text"),
        }
    )


def lookup_cases(requests: DataFrame, queue: DataFrame) -> DataFrame:
    """Left join each request to its queued case and add a ``status`` of FOUND, NOT_QUEUED or INVALID."""
    request_keys = with_case_key(requests).select("request_id", *CASE_KEY)
    status = (
        when(~all_not_null(*CASE_KEY), INVALID)
        .when(all_not_null("day_rank"), FOUND)
        .otherwise(NOT_QUEUED)
    )
    joined = lookup_join(request_keys, queue.select(QUEUE_COLUMNS), CASE_KEY, "left")
    return joined.select("request_id", status.alias("status"), *QUEUE_COLUMNS)


def filter_matched_requests(answers: DataFrame) -> DataFrame:
    """Return the request id and case key of the ``lookup_cases`` rows that matched a queued case."""
    return answers.filter(col("status") == FOUND).select("request_id", *CASE_KEY)


def get_case_evidence(
    answers: DataFrame, signals: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ``evidence_limit`` signals for each matched request: zero balances first, then by amount.

    Logs a warning if matched cases have no signals, which suggests that the queue is stale.
    """
    matched_requests = filter_matched_requests(answers)
    cases = _deduplicate_cases(matched_requests)
    top_signals = _get_top_signals(cases, signals, settings, settings.evidence_limit)
    evidence = Lookup(top_signals, CASE_KEY, cases=count_if(col("place") == 1))
    if missing_count := cases.row_count - evidence.metrics["cases"]:
        examples = [
            tuple(case)
            for case in cases.missing_from(evidence.rows).take(_MAX_CASES_IN_WARNING)
        ]
        log.warning(
            "%d queued cases have no signals, among them %s", missing_count, examples
        )
    return evidence.join(matched_requests).select(
        "request_id", *CASE_KEY, col("place").alias("evidence_rank"), *_EVIDENCE_FIELDS
    )


def case_context(
    answers: DataFrame,
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the ``context_limit`` largest outgoing transactions for each matched request, flagged or not."""
    matched_requests = filter_matched_requests(answers)
    context = _get_largest_outgoing(
        _deduplicate_cases(matched_requests),
        transactions,
        settings,
        settings.context_limit,
    )
    return lookup_join(matched_requests, context, CASE_KEY).select(
        "request_id",
        "day_start_step",
        col("place").alias("context_rank"),
        "tx_rowid",
        "step",
        "type",
        "amount",
        col("subject_entity_id").alias("nameorig"),
        "namedest",
        "oldbalanceorg",
        "newbalanceorig",
    )


def case_dossiers(
    queue: DataFrame,
    signals: DataFrame,
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each queued case with its evidence and context as nested arrays. Cases without evidence are dropped."""
    header_columns = [
        *CASE_KEY,
        "day_rank",
        "priority_score",
        "total_amount",
        "primary_reason_text",
    ]
    cases = Lookup(
        queue.withColumn("primary_reason_text", rules.reason_text()).select(
            header_columns
        ),
        CASE_KEY,
    )
    # Fetch one row beyond each limit to detect truncation.
    evidence = _get_top_signals(cases, signals, settings, settings.evidence_limit + 1)
    context = _get_largest_outgoing(
        cases, transactions, settings, settings.context_limit + 1
    )
    case_details = _collect_per_case(
        evidence, "evidence", _EVIDENCE_FIELDS, settings.evidence_limit
    ).join(
        _collect_per_case(context, "context", _CONTEXT_FIELDS, settings.context_limit),
        CASE_KEY,
        "left",
    )
    return cases.join(case_details).select(
        *header_columns,
        "evidence",
        "context",
        "evidence_cut",
        coalesce_false("context_cut").alias("context_cut"),
    )


def account_history(
    accounts: DataFrame,
    transactions: DataFrame,
    queue: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate sent transactions by day for each ``subject_entity_id`` in ``accounts``, with its queue rank if any."""
    account_lookup = Lookup(
        accounts.select("subject_entity_id").distinct(), ["subject_entity_id"]
    )
    sent = transactions.filter(all_not_null("nameorig", "step")).withColumnRenamed(
        "nameorig", "subject_entity_id"
    )
    is_outgoing = rules.is_outgoing(settings)
    daily_totals = (
        account_lookup.narrow(sent)
        .groupBy(
            "subject_entity_id",
            window_start("step", settings.day_steps).alias("day_start_step"),
        )
        .agg(
            count("*").alias("tx_count"),
            count_if(is_outgoing).alias("out_tx_count"),
            money_sum(when(is_outgoing, col("amount"))).alias("out_amount"),
        )
    )
    return account_lookup.join(daily_totals, "left_semi").join(
        queue.select(*CASE_KEY, "day_rank"), CASE_KEY, "left"
    )


def get_queue_review_status(requests: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the request count, distinct investigator count and earliest request for every queued case."""
    queued = Lookup(queue.select(*CASE_KEY, "day_rank"), CASE_KEY)
    timestamped_request = when(
        all_not_null("requested_at"),
        struct("requested_at", "request_id", "investigator"),
    )
    request_stats = (
        queued.narrow(with_case_key(requests))
        .groupBy(CASE_KEY)
        .agg(
            count("*").alias("request_count"),
            count_distinct("investigator").alias("investigators"),
            F.min(timestamped_request).alias("first"),
        )
    )
    return queued.rows.join(request_stats, CASE_KEY, "left").select(
        *CASE_KEY,
        "day_rank",
        coalesce_zero("request_count").alias("request_count"),
        coalesce_zero("investigators").alias("investigators"),
        col("first.requested_at").alias("first_requested_at"),
        col("first.investigator").alias("first_investigator"),
    )


def _deduplicate_cases(matched_requests: DataFrame) -> Lookup:
    """Return the distinct case keys, so that a case requested several times is computed only once."""
    return Lookup(matched_requests.select(CASE_KEY).distinct(), CASE_KEY)


def _get_top_signals(
    cases: Lookup, signals: DataFrame, settings: RuleSettings, limit: int
) -> DataFrame:
    candidates = with_enclosing_day(signals, settings).select(
        *CASE_KEY, *_EVIDENCE_FIELDS
    )
    order_by = [col("reason_code") != rules.IMPOSSIBLE, desc("amount"), asc("tx_rowid")]
    return _top_n_per_case(cases, candidates, order_by, limit)


def _get_largest_outgoing(
    cases: Lookup, transactions: DataFrame, settings: RuleSettings, limit: int
) -> DataFrame:
    candidates = with_enclosing_day(
        filter_outgoing(transactions, settings), settings
    ).select(*CASE_KEY, *_CONTEXT_FIELDS)
    return _top_n_per_case(
        cases, candidates, [desc_nulls_last("amount"), asc("tx_rowid")], limit
    )


def _top_n_per_case(
    cases: Lookup, candidates: DataFrame, order_by: list[Column], limit: int
) -> DataFrame:
    return cases.join(
        top_n_per_group(cases.narrow(candidates), CASE_KEY, order_by, limit, "place"),
        "left_semi",
    )


def _collect_per_case(
    ranked: DataFrame, name: str, fields: list[str], limit: int
) -> DataFrame:
    entry = when(col("place") <= limit, struct("place", struct(*fields).alias("item")))
    return ranked.groupBy(CASE_KEY).agg(
        sort_array(collect_list(entry)).getField("item").alias(name),
        (F.max("place") > limit).alias(f"{name}_cut"),
    )
