"""Tests for model accuracy on holdout days and agreement with NumPy reference implementations."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgersift import Warehouse
from ledgersift.models import (
    HOLDOUT_START_STEP,
    case_rank,
    fraud_score,
    outliers,
    peer_groups,
)
from ledgersift.operators import profiles
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.queries import models
from ledgersift.sources.inputs import read_transaction_log
from tests.helpers import run_reference_sql, create_log_df, collect_unique_rows, tx


def compute_pairwise_auc(scores, labels):
    margins = np.subtract.outer(
        *(scores[labels == label].to_numpy(float) for label in (1, 0))
    )
    return (np.sign(margins).mean() + 1) / 2


def flip_holdout_labels(log_df):
    label = col("isfraud")
    return log_df.withColumn(
        "isfraud", when(col("step") >= HOLDOUT_START_STEP, 1 - label).otherwise(label)
    )


def test_fraud_score_outperforms_rule_without_label_leakage(
    spark, warehouse, medium_ledger
):
    log_df = read_transaction_log(spark, medium_ledger)
    fraud_score.train(warehouse, log_df)
    scored_df = fraud_score.score(Warehouse(spark, warehouse.folder.root), log_df)
    scored_pdf = scored_df.toPandas()
    assert (
        len(scored_pdf)
        == log_df.where("type IN ('TRANSFER', 'CASH_OUT') AND step >= 480").count()
    )
    assert scored_pdf.fraud_score.between(0, 1).all()
    roc_auc = {
        score_col: compute_pairwise_auc(scored_pdf[score_col], scored_pdf.isfraud)
        for score_col in ("fraud_score", "is_signal")
    }
    assert roc_auc["fraud_score"] > roc_auc["is_signal"] + 0.1
    assert fraud_score.compute_roc_auc(scored_df) == pytest.approx(roc_auc, abs=1e-3)

    flipped_df = flip_holdout_labels(log_df).repartition(3)
    fraud_score.train(warehouse, flipped_df)
    rescored_df = fraud_score.score(warehouse, flipped_df)
    assert collect_unique_rows(
        rescored_df, "tx_rowid", "fraud_score"
    ) == collect_unique_rows(scored_df, "tx_rowid", "fraud_score")


def test_case_rank_outperforms_priority_score_without_temporal_leakage(
    spark, warehouse, medium_ledger
):
    def train_and_rank(log_df):
        features_df = case_rank.build_case_features(log_df)
        case_rank.train(warehouse, features_df)
        return case_rank.rank(warehouse, features_df)

    log_df = read_transaction_log(spark, medium_ledger)
    ranked_df = train_and_rank(log_df)
    ranked_pdf = ranked_df.toPandas().sort_values(
        ["model_score", "subject_entity_id"], ascending=[False, True]
    )
    assert compute_pairwise_auc(
        ranked_pdf.model_score, ranked_pdf.label
    ) > compute_pairwise_auc(ranked_pdf.priority_score, ranked_pdf.label)
    assert (
        ranked_pdf.model_rank == ranked_pdf.groupby("day_start_step").cumcount() + 1
    ).all()
    precision_at_10 = (ranked_pdf.label[ranked_pdf.model_rank <= 10] == 1).mean()
    assert case_rank.compute_precision_at_k(ranked_df)["model@10"] == pytest.approx(
        precision_at_10
    )

    columns = ["subject_entity_id", "model_score", "model_rank"]
    first_day_df = train_and_rank(flip_holdout_labels(log_df).where("step < 504"))
    assert collect_unique_rows(first_day_df, *columns) == collect_unique_rows(
        ranked_df.where("day_start_step = 480"), *columns
    )


def test_single_class_training_data_yields_constant_scores(spark, warehouse):
    rows = [
        tx(1, "a", isfraud=0),
        tx(2, "b", isfraud=2),
        tx(500, None, amount=math.nan, isfraud=1),
        tx(480, "c"),
    ]
    fraud_score.train(warehouse, create_log_df(spark, rows))
    assert collect_unique_rows(
        fraud_score.score(warehouse, create_log_df(spark, rows)),
        "tx_rowid",
        "fraud_score",
    ) == {(3, 0.5), (4, 0.5)}


@pytest.mark.parametrize("ledger", ["medium_ledger", "awkward_ledger"])
def test_peer_groups_are_compact_and_assigned_by_nearest_centroid(
    request, spark, ledger
):
    accounts_pdf = models.account_peer_groups(
        spark, request.getfixturevalue(ledger)
    ).toPandas()
    log_features = np.log1p(accounts_pdf[list(peer_groups.MEASURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    groups = scaled_features.groupby(accounts_pdf.peer_group)
    assigned_sq_dist = ((scaled_features - groups.transform("mean")) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((scaled_features.to_numpy()[:, None] - groups.mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert set(accounts_pdf.peer_group) <= set(range(8))
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() > 0.97
    assert assigned_sq_dist.sum() < 0.35 * (scaled_features**2).to_numpy().sum()


def test_unseen_account_is_assigned_to_peer_group_with_similar_behavior(
    spark, warehouse
):
    training_rows = [tx(1, "payer", "shop")] * 9
    peer_groups.train(
        warehouse, profiles.compute_account_totals(create_log_df(spark, training_rows))
    )
    accounts_df = profiles.compute_account_totals(
        create_log_df(spark, training_rows + [tx(1, "new payer", "new shop")] * 8)
    )
    assignments = dict(
        collect_unique_rows(
            peer_groups.assign(warehouse, accounts_df), "account_id", "peer_group"
        )
    )
    assert (
        assignments["new payer"]
        == assignments["payer"]
        != assignments["shop"]
        == assignments["new shop"]
    )


def test_outlier_score_is_the_squared_mahalanobis_distance(spark, small_ledger):
    columns, profile_rows = run_reference_sql("account_day_profile", small_ledger)
    points = {
        row[:2]: np.log1p([row[columns.index(name)] for name in outliers.MEASURES])
        for row in profile_rows
    }
    training_points = np.array(
        [point for (_, day), point in points.items() if day < HOLDOUT_START_STEP]
    )
    precision_matrix = np.linalg.inv(
        np.cov(training_points.T, bias=True) + 1e-6 * np.eye(5)
    )
    deviations = {
        key: point - training_points.mean(axis=0)
        for key, point in points.items()
        if key[1] >= HOLDOUT_START_STEP
    }

    result = collect_unique_rows(models.account_day_outliers(spark, small_ledger))
    expected = {
        key: deviation @ precision_matrix @ deviation
        for key, deviation in deviations.items()
    }
    assert {row[:2]: row[2] for row in result} == pytest.approx(expected, rel=1e-9)
    case_keys = {
        case[:2] for case in run_reference_sql("balance_cases", small_ledger)[1]
    }
    assert {row[:2] for row in result if row[3]} == case_keys & set(expected)


def test_outlier_score_is_null_without_training_data(spark, warehouse):
    log_df = create_log_df(spark, [tx(500, "a", "a")])
    outliers.train(warehouse, profiles.account_day_profile(log_df))
    scored_df = outliers.score(
        warehouse,
        profiles.account_day_profile(log_df),
        balance_cases(balance_signals(log_df)),
    )
    assert collect_unique_rows(scored_df) == {("a", 480, None, False)}
