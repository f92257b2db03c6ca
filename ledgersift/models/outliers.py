"""Outlier scoring for account-days, using the squared Mahalanobis distance from the training distribution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, log1p

from ledgersift.functions.nulls import coalesce_false
from ledgersift.models import HOLDOUT_START_STEP
from ledgersift.sources import tables
from ledgersift.sources.warehouse import Warehouse

MEASURES = ("sent_count", "received_count", "out_amount", "in_amount", "receivers")

# Added to the diagonal so the covariance matrix is invertible even if a measure is constant.
_RIDGE = 1e-6


def train(
    warehouse: Warehouse, profiles: DataFrame, until: int = HOLDOUT_START_STEP
) -> None:
    """Save the mean and covariance of the log-transformed measures for account-days before step ``until``."""
    covariance = [
        array(*[covar_pop(*sorted([row, column])) for column in MEASURES])
        for row in MEASURES
    ]
    model_df = _log_transform(profiles.filter(col("day_start_step") < until)).agg(
        count("*").alias("account_days"),
        array(*map(avg, MEASURES)).alias("mean"),
        array(*covariance).alias("covariance"),
    )
    warehouse.replace(tables.OUTLIER_MODEL, model_df)


def score(
    warehouse: Warehouse,
    profiles: DataFrame,
    cases: DataFrame,
    since: int = HOLDOUT_START_STEP,
) -> DataFrame:
    """Score account-days from step ``since`` onward. High scores without ``has_case`` are outliers the rules missed."""
    model = warehouse.read(tables.OUTLIER_MODEL).first()
    distance = lit(None).cast("double")
    if model.account_days:
        # Given the Cholesky factorization L L' of the covariance, the distance is the squared norm of inverse(L) (x - mean).
        whitening = np.linalg.inv(
            np.linalg.cholesky(
                np.array(model.covariance) + _RIDGE * np.eye(len(MEASURES))
            )
        )
        centred = [
            col(name) - mean for name, mean in zip(MEASURES, model.mean, strict=True)
        ]
        whitened = [
            sum(value * weight for value, weight in zip(centred, row, strict=True))
            for row in whitening.tolist()
        ]
        distance = sum(component**2 for component in whitened)

    join_keys = ["account_id", "day_start_step"]
    case_flags_df = cases.select("subject_entity_id", "start_step", lit(True)).toDF(
        *join_keys, "has_case"
    )
    holdout_df = _log_transform(profiles.filter(col("day_start_step") >= since)).join(
        case_flags_df, join_keys, "left"
    )
    return holdout_df.select(
        *join_keys,
        distance.alias("outlier_score"),
        coalesce_false("has_case").alias("has_case"),
    )


def _log_transform(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns({name: log1p(name) for name in MEASURES})
