"""Test case backlog carry-over against a day-by-day simulation."""

import random
from decimal import Decimal

import pytest

from ledgersift import RuleSettings, schemas
from ledgersift.operators.backlog import queue_backlog_carry_over
from tests.helpers import create_df, collect_unique_rows

CASES_PER_DAY = {
    -48: 9,
    0: 2,
    24: 40,
    48: 1,
    120: 12,
    2400: 3,
    2424: 30,
    2448: 6,
    None: 2,
}


def generate_random_cases():
    rng = random.Random(5)
    return [
        {
            "subject_entity_id": subject,
            "start_step": day,
            "impossible_count": rng.randrange(3),
            "total_amount": Decimal(rng.randrange(3)),
            "signal_count": rng.randrange(2, 4),
        }
        for day, count in CASES_PER_DAY.items()
        for subject in rng.sample([None, "", "😀", "Ｚ", *map(str, range(40))], count)
    ]


def simulate_daily_backlog(cases, top_k):
    def priority_key(case):
        severity = (
            not case["impossible_count"],
            -case["total_amount"],
            -case["signal_count"],
        )
        return (
            *severity,
            case["start_step"],
            case["subject_entity_id"] is None,
            case["subject_entity_id"],
        )

    days = [day for day in CASES_PER_DAY if day is not None]
    reviewed, backlog = set(), []
    for day in range(min(days), max(days) + 1, 24):
        backlog = sorted(
            backlog + [case for case in cases if case["start_step"] == day],
            key=priority_key,
        )
        for rank, case in enumerate(backlog[:top_k], 1):
            reviewed.add(
                (
                    case["subject_entity_id"],
                    case["start_step"],
                    day,
                    rank,
                    (day - case["start_step"]) // 24,
                )
            )
        backlog = backlog[top_k:]
    return reviewed | {
        (case["subject_entity_id"], case["start_step"], None, None, None)
        for case in backlog
    }


@pytest.mark.parametrize(("top_k", "cases_per_slice"), [(5, 1000), (5, 7), (1, 1)])
def test_backlog_carry_over_matches_daily_simulation(spark, top_k, cases_per_slice):
    cases = generate_random_cases()
    result = queue_backlog_carry_over(
        create_df(spark, cases, schemas.CASES),
        RuleSettings(top_k=top_k),
        cases_per_slice,
    )
    assert collect_unique_rows(result) == simulate_daily_backlog(cases, top_k)
