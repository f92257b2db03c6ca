"""Tests comparing sketch estimates with exact results on a log large enough to force approximation."""

import numpy as np
import pandas as pd
import pytest

from ledgersift.operators import sketches
from ledgersift.operators.balance import balance_signals
from tests.helpers import collect_unique_rows


@pytest.fixture(scope="module")
def log(spark):
    return spark.range(0, 240_000, numPartitions=5).selectExpr(
        "id AS tx_rowid",
        "nullif(id % 239 + if(id % 239 > 120, 96, 0), 7) AS step",
        "element_at(array('TRANSFER', 'CASH_OUT', 'TRANSFER', 'PAYMENT', NULL), int(id % 5) + 1) AS type",
        "nullif(double(abs(hash(id)) % 50000 - 100), 13D) AS amount",
        "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 101 = 0 THEN NULL WHEN id % 103 = 0 THEN ''"
        " ELSE concat('C', abs(hash(id, 1)) % 70000) END AS nameorig",
        "CASE WHEN id % 107 = 0 THEN NULL WHEN id % 4 = 0 THEN concat('M', int(1000 / (1 + id % 997)))"
        " ELSE concat('C', abs(hash(id, 2)) % 70000) END AS namedest",
        "double(id % 7 * 2000) AS oldbalanceorg",
        "0D AS newbalanceorig",
    )


@pytest.fixture(scope="module")
def rows(log):
    return log.toArrow().to_pandas().assign(day=lambda rows: rows.step // 24 * 24)


@pytest.fixture(scope="module")
def outgoing(rows):
    return rows[rows.type.isin(["TRANSFER", "CASH_OUT"])]


def test_distinct_counterparty_estimates_are_within_tolerance_and_ignore_duplicates(
    log, outgoing
):
    payments = outgoing.dropna(subset=["nameorig", "namedest"])
    sent = payments.groupby("nameorig").namedest
    received = payments.groupby("namedest").nameorig
    exact = pd.concat(
        [sent.size(), received.size(), sent.nunique(), received.nunique()], axis=1
    ).fillna(0)
    estimates, estimates_with_duplicates = (
        sketches.approx_distinct_counterparties(df)
        .toArrow()
        .to_pandas()
        .set_index("account_id")
        for df in (log, log.union(log))
    )
    assert sorted(estimates.index) == sorted(exact.index)
    estimates = estimates.loc[exact.index].to_numpy()
    estimates_with_duplicates = estimates_with_duplicates.loc[exact.index].to_numpy()
    exact = exact.to_numpy()
    np.testing.assert_array_equal(estimates[:, :2], exact[:, :2])
    np.testing.assert_allclose(estimates[:, 2:], exact[:, 2:], rtol=0.03)
    np.testing.assert_array_equal(estimates[:, 2:], estimates_with_duplicates[:, 2:])


def test_percentiles_are_observed_values_within_rank_error(log, outgoing):
    measures = outgoing[outgoing.amount > 0].assign(AMOUNT=lambda rows: rows.amount)
    measures["RATIO"] = measures.amount / measures.oldbalanceorg.where(
        measures.oldbalanceorg > 0
    )
    groups = measures.groupby(["day", "type"])
    estimates = collect_unique_rows(sketches.approx_amount_quantiles(log))
    assert len(estimates) == groups.ngroups * 2 * len(sketches.PERCENTILES)
    for day, tx_type, measure, pct, count, estimate in estimates:
        values = np.sort(groups.get_group((day, tx_type))[measure].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * pct / 100).min() <= 0.001 * count + 1


@pytest.mark.parametrize(
    ("side", "column"), [("SENDER", "nameorig"), ("RECEIVER", "namedest")]
)
def test_heavy_hitters_include_frequent_accounts_and_exclude_rare_ones(
    log, rows, side, column
):
    exact = rows[column].value_counts()
    total = exact.sum()
    heavy_hitters = [
        row[1:]
        for row in collect_unique_rows(sketches.approx_heavy_accounts(log))
        if row[0] == side
    ]
    assert set(exact[exact >= 0.001 * total].index) <= {
        account for account, _, _ in heavy_hitters
    }
    for account, side_row_count, estimate in heavy_hitters:
        assert side_row_count == total
        assert abs(estimate - exact[account]) <= 0.0005 * total <= exact[account]


def test_rolling_counts_use_calendar_day_windows(log):
    signals = balance_signals(log)
    flagged = signals.toArrow().to_pandas().dropna(subset=["subject_entity_id", "step"])
    days = flagged.step // 24 * 24
    estimates = collect_unique_rows(
        sketches.rolling_flagged_accounts(sketches.flagged_account_sketches(signals))
    )
    assert {row[:2] for row in estimates} == set(days.value_counts().items())
    for day, _, *approx_counts in estimates:
        exact = [
            flagged.subject_entity_id[days.between(start_day, day)].nunique()
            for start_day in (day, day - 6 * 24, 0)
        ]
        assert approx_counts == pytest.approx(exact, rel=0.03)
