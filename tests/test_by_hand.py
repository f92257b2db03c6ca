"""Test detectors, audits and reports against hand-computed results on small transaction logs."""

import random

import pytest

from ledgersift import RuleSettings
from ledgersift.functions import rules
from ledgersift.operators import evaluation, patterns, quality, what_if, workload
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.matching import with_earlier_match
from ledgersift.operators.queue import daily_queue, enrich_queue
from tests.helpers import create_log_df, add_row_ids, collect_unique_rows, tx

TOP_ONE_SETTINGS = RuleSettings(top_k=1)


def case(step, sender, amount=300_000.0, receiver="M", **overrides):
    """Return a zero-balance transaction that, at the default amount, triggers a case on its own."""
    return tx(step, sender, receiver, amount, 0.0, **overrides)


def build_queue(log):
    return daily_queue(balance_cases(balance_signals(log)))


def test_large_transfer_from_zero_balance_account_ranks_first_in_daily_queue(spark):
    log = create_log_df(spark, [case(276, "C1", 92_445_516.64), case(264, "C2")])
    columns = [
        "day_start_step",
        "day_end_step",
        "priority_score",
        "evidence_step",
        "primary_reason_text",
    ]
    top_case = enrich_queue(build_queue(log), balance_signals(log)).filter(
        "day_rank = 1"
    )
    assert collect_unique_rows(top_case, *columns) == {
        (264, 287, 1_092_446_516.64, 276, rules.IMPOSSIBLE_TEXT)
    }


def test_detects_round_trips_among_unrelated_transfers_and_within_same_hour(spark):
    rows = [
        tx(1, "a", "b", 1000.0),
        tx(2, "a", "b", 1.0),
        tx(169, "b", "a", 900.0),
        tx(170, "b", "a", 1.5),
    ]
    rows += [tx(5, "c", "d", 500.0), tx(5, "c", "d", 9000.0), tx(5, "d", "c", 550.0)]
    rows += [tx(1, "e", "f", 700.0), tx(170, "f", "e", 700.0)]
    round_trips = patterns.find_round_trip_transfers(create_log_df(spark, rows))
    assert collect_unique_rows(
        round_trips, "subject_entity_id", "out_tx_rowid", "back_tx_rowid"
    ) == {("a", 1, 3), ("c", 5, 7)}


@pytest.mark.parametrize("percents", [(90, 110), (90, 100), (100, 100), (20, 100)])
def test_earlier_match_agrees_with_all_pairs_comparison(spark, percents):
    rng = random.Random(7)
    rows = add_row_ids(
        [
            tx(rng.randrange(-9, 20), rng.choice("ab"), amount=rng.randrange(50, 150))
            for _ in range(400)
        ]
    )
    expected = set()
    for row in rows:
        candidates = [
            (row["step"] - other["step"], other["tx_rowid"])
            for other in rows
            if other["nameorig"] == row["nameorig"]
            and (row["step"] - 6, len(rows))
            < (other["step"], other["tx_rowid"])
            < (row["step"], row["tx_rowid"])
            and percents[0] * other["amount"]
            <= 100 * row["amount"]
            <= percents[1] * other["amount"]
        ]
        expected |= {(row["tx_rowid"], min(candidates)[1])} if candidates else set()
    log = create_log_df(spark, rows).select("tx_rowid", "nameorig", "step", "amount")
    matched = with_earlier_match(
        log, log, ["nameorig"], (percents[0] / 100, percents[1] / 100), max_delay=5
    )
    assert (
        collect_unique_rows(matched.selectExpr("tx_rowid", "earlier.tx_rowid AS match"))
        == expected
    )


def test_matching_avoids_join_explosion_on_hot_key(spark):
    """Twenty billion pairs satisfy the match condition, so this test would not finish if they were materialised."""
    skewed_log = spark.range(200_000).selectExpr(
        "id AS tx_rowid", "'hub' AS account", "id % 2 AS step", "100D AS amount"
    )
    matched = with_earlier_match(
        skewed_log, skewed_log, ["account"], (0.9, 1), max_delay=23
    )
    assert collect_unique_rows(matched.groupBy("earlier.tx_rowid").count()) == {
        (0, 100_000),
        (1, 99_999),
    }


def test_structuring_requires_three_near_threshold_payments_forming_a_majority(spark):
    rows = [
        tx(step, "split", amount=amount)
        for step, amount in ((0, 180_000.0), (30, 199_999.99), (71, 190_000.0))
    ]
    rows += [tx(step, "slow", amount=190_000.0) for step in (0, 30, 72)]
    rows += [tx(1, "busy", amount=amount) for amount in (190_000.0, 200_000.0) * 3]
    assert collect_unique_rows(
        patterns.detect_structuring(create_log_df(spark, rows))
    ) == {("split", 48, 3, 3, 569_999.99)}


def test_reactivation_requires_two_dormant_weeks_and_large_total(spark):
    rows = [tx(0, sender) for sender in ("woken", "early", "modest")]
    rows += [
        case(15 * 24, "woken"),
        case(13 * 24, "early"),
        tx(15 * 24, "modest"),
        case(15 * 24, "new"),
    ]
    reactivations = patterns.detect_dormant_account_reactivations(
        create_log_df(spark, rows)
    )
    assert collect_unique_rows(
        reactivations, "subject_entity_id", "day_start_step"
    ) == {("woken", 360)}


def test_fan_in_requires_three_senders_on_same_day(spark):
    rows = [
        case(1, "a", receiver="x"),
        case(2, "b", 5.0, "x"),
        case(3, "c", 7.0, "x"),
        case(4, "x", receiver="x"),
    ]
    log = create_log_df(
        spark,
        [
            *rows,
            case(1, "a", 1.0, "y"),
            case(2, "d", 1.0, "y"),
            case(24, "e", 1.0, "y"),
        ],
    )
    assert collect_unique_rows(
        patterns.find_fan_in_receivers(balance_signals(log), build_queue(log))
    ) == {("x", 0, 3, 3, 300_012, 1, "a")}


def test_spike_requires_five_times_prior_week_daily_average(spark):
    rows = [
        tx(24 * day, sender, amount=140_000.0)
        for day in range(3)
        for sender in ("spike", "short")
    ]
    log = create_log_df(
        spark,
        [
            *rows,
            tx(100, "spike", amount=300_000.0),
            tx(100, "short", amount=299_999.99),
        ],
    )
    assert collect_unique_rows(patterns.detect_account_baseline_spikes(log)) == {
        ("spike", 96, 300_000, 3, 60_000)
    }


def test_reports_queue_slots_used_by_accounts_with_unpopulated_balances(spark):
    rows = [case(step, sender) for step in (0, 24) for sender in ("blank", "real")]
    log = create_log_df(
        spark, [*rows, case(48, "blank", 5.0), case(48, "real"), tx(49, "real")]
    )
    assert collect_unique_rows(
        quality.find_zero_balance_accounts(log, build_queue(log))
    ) == {("blank", 3, 3, 2, 1)}


def test_name_variants_map_to_canonical_account_id(spark):
    variants = quality.find_account_name_variants(
        create_log_df(
            spark, [tx(1, "C1", " c1"), tx(1, "Ｃ１", "C1"), tx(1, "c2", "c2")]
        )
    )
    columns = ["spelling", "account_id", "mentions", "standard_mentions"]
    assert collect_unique_rows(variants, *columns) == {
        (" c1", "C1", 1, 2),
        ("Ｃ１", "C1", 1, 2),
        ("c2", "C2", 2, 0),
    }


def test_duplicate_transaction_displaces_real_case_from_queue(spark):
    signals = balance_signals(
        create_log_df(
            spark, [case(1, "twice"), case(1, "twice"), case(1, "once", 400_000.0)]
        )
    )
    changes = what_if.diff_queue_without_duplicates(signals, TOP_ONE_SETTINGS)
    assert collect_unique_rows(changes, "subject_entity_id", "change_type") == {
        ("twice", "LEFT"),
        ("once", "ENTERED"),
    }


def test_outage_displaces_real_case_from_queue(spark):
    baseline = [tx(step, f"C{i}") for step in range(30) for i in range(40)]
    outage = [case(30, f"C{i}", 300_000.0 - i) for i in range(40)]
    drains = [tx(31, "real", amount=150_000.0, balance=150_000.0)] * 2
    changes = what_if.diff_queue_without_outages(
        create_log_df(spark, baseline + outage + drains), TOP_ONE_SETTINGS
    )
    assert collect_unique_rows(changes, "subject_entity_id", "change_type") == {
        ("C0", "LEFT"),
        ("real", "ENTERED"),
    }


def test_fraud_hit_rate_and_overflow_by_queue_depth(spark):
    log = create_log_df(
        spark,
        [
            case(1, f"C{rank}", 1e6 - rank, isfraud=int(rank in (1, 4)))
            for rank in range(1, 6)
        ],
    )
    expected_curve = {(2, 2, 1, 0.5, 0.5), (4, 4, 2, 0.5, 1.0), (8, 5, 2, 0.0, 1.0)}
    assert (
        collect_unique_rows(evaluation.compute_queue_depth_curve(log, smallest=2))
        == expected_curve
    )
    assert collect_unique_rows(
        evaluation.compute_hit_rate_at_k(log, depths=[1, 10])
    ) == {(0, 1, 1, 1, 1.0), (0, 10, 5, 2, 0.4)}
    overflow = workload.compute_daily_queue_overflow(
        balance_cases(balance_signals(log)), RuleSettings(top_k=3)
    )
    assert collect_unique_rows(overflow) == {
        (0, 5, 3, 2, 1_999_991, 2, 999_997, 999_996)
    }


def test_day_without_cases_ends_episode(spark):
    cases = balance_cases(
        balance_signals(create_log_df(spark, [case(step, "A") for step in (0, 47, 72)]))
    )
    assert collect_unique_rows(
        workload.merge_cases_into_episodes(cases), "first_day_step", "last_day_step"
    ) == {(0, 24), (72, 72)}
