"""Scoring and clustering models. Those with a holdout split train on the first 20 days and score the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersift import scratch
from ledgersift.models import (
    HOLDOUT_START_STEP,
    case_rank,
    fraud_score,
    outliers,
    peer_groups,
)
from ledgersift.operators import profiles
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.queue import CASE_KEY
from ledgersift.queries import query
from ledgersift.sources.inputs import read_transaction_log
from ledgersift.sources.warehouse import Warehouse


@query
def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud probability of each outgoing transaction in the holdout period."""
    warehouse = Warehouse.in_scratch(spark)
    transactions = read_transaction_log(spark, data_dir)
    fraud_score.train(warehouse, transactions)
    predictions = fraud_score.score(warehouse, transactions)
    fraud_score.compute_roc_auc(predictions)
    return predictions.drop("isfraud")


@query
def case_rank_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cases in the holdout period by predicted fraud probability."""
    warehouse = Warehouse.in_scratch(spark)
    case_features = case_rank.build_case_features(read_transaction_log(spark, data_dir))
    case_rank.train(warehouse, case_features)
    ranked_cases = case_rank.rank(warehouse, case_features)
    case_rank.compute_precision_at_k(ranked_cases)
    return ranked_cases.select(*CASE_KEY, "priority_score", "model_score", "model_rank")


@query
def account_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight behavioural peer groups and return each account's totals and group."""
    warehouse = Warehouse.in_scratch(spark)
    account_totals = scratch.checkpoint(
        profiles.compute_account_totals(read_transaction_log(spark, data_dir))
    ).rows
    peer_groups.train(warehouse, account_totals)
    return peer_groups.assign(warehouse, account_totals)


@query
def account_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier score of each account-day in the holdout period and whether the rules raised a case."""
    warehouse = Warehouse.in_scratch(spark)
    transactions = read_transaction_log(spark, data_dir)
    is_holdout = col("step") >= HOLDOUT_START_STEP
    outliers.train(
        warehouse, profiles.account_day_profile(transactions.filter(~is_holdout))
    )
    holdout = transactions.filter(is_holdout)
    return outliers.score(
        warehouse,
        profiles.account_day_profile(holdout),
        balance_cases(balance_signals(holdout)),
    )
