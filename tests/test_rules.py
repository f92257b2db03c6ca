"""Tests for the core rules, with hand-computed expected results for each branch and boundary."""

import math
from decimal import Decimal

import pytest

from ledgersift import RuleSettings, schemas
from ledgersift.functions import rules
from ledgersift.operators import investigate, reports
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.queue import daily_queue, enrich_queue
from ledgersift.operators.velocity import (
    compute_sliding_velocity_alerts,
    velocity_alerts,
)
from ledgersift.settings import DEFAULT_SETTINGS
from tests.helpers import create_df, create_log_df, collect_unique_rows, tx

SUBJECT = "subject_entity_id"


def from_zero(step, sender, amount):
    return tx(step, sender, amount=amount, balance=0.0)


def balance_drain_tx(step, sender, amount):
    return tx(step, sender, amount=amount, balance=amount)


def build_queue(log, settings=DEFAULT_SETTINGS):
    return daily_queue(
        balance_cases(balance_signals(log, settings), settings), settings
    )


def create_requests_df(spark, *cases):
    rows = [
        {"request_id": n, "subject_text": subject, "day_text": day}
        for n, (subject, day) in enumerate(cases)
    ]
    return create_df(spark, rows, schemas.CASE_REQUESTS)


def test_signals_trigger_exactly_at_thresholds(spark):
    rows = [
        tx(0, "from zero", amount=0.01, balance=0.0),
        tx(0, "from negative zero", amount=5.0, balance=-0.0, kind="CASH_OUT"),
        tx(0, "nine tenths", amount=90.0, balance=100.0),
        tx(None, "overdraft", amount=150.0, balance=100.0),
        tx(0, "just under", amount=89.99, balance=100.0),
        tx(0, "nothing from zero", amount=0.0, balance=0.0),
        tx(0, "both negative", amount=-5.0, balance=-5.0),
        tx(0, "no balance", balance=None),
        tx(0, "not a number", amount=math.nan, balance=0.0),
        tx(0, "infinite", amount=math.inf, balance=1.0),
        tx(0, "payment", balance=0.0, kind="PAYMENT"),
        tx(0, "lower case", balance=0.0, kind="transfer"),
    ]
    assert collect_unique_rows(
        balance_signals(create_log_df(spark, rows)),
        SUBJECT,
        "reason_code",
        "drain_ratio",
    ) == {
        ("from zero", "IMPOSSIBLE_OLD_BALANCE", None),
        ("from negative zero", "IMPOSSIBLE_OLD_BALANCE", None),
        ("nine tenths", "DRAINS_BALANCE", 0.9),
        ("overdraft", "DRAINS_BALANCE", 1.5),
    }


def test_each_qualifying_condition_creates_a_case(spark):
    rows = [
        *[from_zero(step, "twice from zero", 1.0) for step in (0, 23)],
        *[from_zero(step, "on two days", 1.0) for step in (23, 24)],
        from_zero(0, "large from zero", 200_000.0),
        from_zero(0, "a cent short", 199_999.99),
        *[balance_drain_tx(0, "two large drains", 100_000.0)] * 2,
        *[balance_drain_tx(0, "two small drains", 99_999.0)] * 2,
        balance_drain_tx(0, "one huge drain", 9e6),
        *[from_zero(None, None, 1.0)] * 2,
    ]
    cases = balance_cases(balance_signals(create_log_df(spark, rows)))
    assert collect_unique_rows(
        cases, SUBJECT, "start_step", "end_step", "impossible_count", "drain_count"
    ) == {
        ("twice from zero", 0, 23, 2, 0),
        ("large from zero", 0, 23, 1, 0),
        ("two large drains", 0, 23, 0, 2),
        (None, None, None, 2, 0),
    }


def test_totals_avoid_floating_point_error(spark):
    amounts = [199_999.4, 0.3, 0.3]
    assert amounts[0] + amounts[1] + amounts[2] < 200_000
    rows = [balance_drain_tx(0, "A", amount) for amount in amounts] + [
        from_zero(0, "B", 0.125)
    ] * 2
    totals = dict(
        balance_cases(balance_signals(create_log_df(spark, rows)))
        .select(SUBJECT, "total_amount")
        .collect()
    )
    assert totals == {"A": Decimal("200000.00"), "B": Decimal("0.26")}


def test_queue_ranks_by_severity_not_priority_score(spark):
    rows = [
        *[balance_drain_tx(0, "more money", 150_000.0)] * 2,
        *[balance_drain_tx(0, "higher score", 99_900.0)] * 3,
        *[from_zero(0, sender, 1.0) for sender in (None, "b", "a")] * 2,
        *[from_zero(0, "more signals", 0.5)] * 4,
    ]
    log = create_log_df(spark, rows)
    assert sorted(
        collect_unique_rows(build_queue(log), "day_rank", SUBJECT, "priority_score")
    ) == [
        (1, "more signals", 1_000_004_002),
        (2, "a", 1_000_002_002),
        (3, "b", 1_000_002_002),
        (4, None, 1_000_002_002),
        (5, "more money", 302_000),
        (6, "higher score", 302_700),
    ]
    assert collect_unique_rows(build_queue(log, RuleSettings(top_k=2)), SUBJECT) == {
        ("more signals",),
        ("a",),
    }


def test_enrichment_uses_first_largest_signal_and_derives_reason_from_counts(spark):
    rows = [
        from_zero(0, None, 900_000.0),
        from_zero(1, "mixed", 10.0),
        balance_drain_tx(3, "mixed", 150_000.0),
        balance_drain_tx(2, "mixed", 150_000.0),
        balance_drain_tx(24, "mixed", 800_000.0),
        *[balance_drain_tx(step, "drains", 400_000.0) for step in (4, 5)],
    ]
    log = create_log_df(spark, rows)
    enriched = enrich_queue(build_queue(log), balance_signals(log))
    assert collect_unique_rows(
        enriched,
        SUBJECT,
        "day_rank",
        "evidence_step",
        "evidence_reason_code",
        "primary_reason_text",
    ) == {
        ("mixed", 2, 3, rules.DRAINS, rules.IMPOSSIBLE_TEXT),
        ("drains", 3, 4, rules.DRAINS, rules.DRAINS_TEXT),
    }
    queue_with_duplicate = enriched.union(enriched.filter("day_rank = 3"))
    assert collect_unique_rows(
        reports.check_duplicate_cases(queue_with_duplicate, balance_signals(log))
    ) == {(3, 2, 1)}


def test_sliding_windows_detect_burst_missed_by_tumbling_windows(spark):
    log = create_log_df(
        spark,
        [
            *[tx(s, "inside") for s in (60, 61, 63, 66, 70, 71)],
            *[tx(71, "cut")] * 5,
            tx(72, "cut"),
        ],
    )
    assert collect_unique_rows(velocity_alerts(log)) == {("inside", 60, 71, 6)}
    assert collect_unique_rows(compute_sliding_velocity_alerts(log)) == {
        ("inside", 71, 60, 6, True),
        ("cut", 72, 61, 6, False),
    }
    assert collect_unique_rows(
        velocity_alerts(log, RuleSettings(velocity_window=4, velocity_min_tx=3))
    ) == {
        ("inside", 60, 63, 3),
        ("cut", 68, 71, 5),
    }


def test_drill_down_shows_queued_cases_only(spark):
    rows = [
        balance_drain_tx(30, "C", 199_910.0),
        from_zero(31, "C", 90.0),
        balance_drain_tx(32, "C", 5.0),
        tx(33, "C", amount=500_000.0),
        tx(34, "C", amount=900_000.0, kind="PAYMENT"),
        balance_drain_tx(35, "no case", 300_000.0),
    ]
    log = create_log_df(spark, rows)
    settings = RuleSettings(evidence_limit=2, context_limit=3)
    requests = create_requests_df(
        spark,
        ("\tC ", "+024"),
        ("c", "24"),
        ("no case", "24"),
        ("C", "30"),
        ("C", "Monday"),
    )
    lookup_results = investigate.lookup_cases(requests, build_queue(log))
    statuses = [
        status
        for _, status in sorted(
            collect_unique_rows(lookup_results, "request_id", "status")
        )
    ]
    assert statuses == ["FOUND", "NOT_QUEUED", "NOT_QUEUED", "NOT_QUEUED", "INVALID"]

    evidence = investigate.get_case_evidence(
        lookup_results, balance_signals(log), settings
    )
    assert collect_unique_rows(evidence, "request_id", "evidence_rank", "step") == {
        (0, 1, 31),
        (0, 2, 30),
    }
    context = investigate.case_context(lookup_results, log, settings)
    assert collect_unique_rows(context, "request_id", "context_rank", "step") == {
        (0, 1, 33),
        (0, 2, 30),
        (0, 3, 31),
    }


@pytest.mark.parametrize(
    "parameters",
    [
        {"top_k": 0},
        {"day_steps": -24},
        {"drain_ratio": math.nan},
        {"outgoing_types": "TRANSFER"},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(parameters):
    with pytest.raises(ValueError, match=next(iter(parameters))):
        RuleSettings(**parameters)
