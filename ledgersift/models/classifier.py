"""Logistic regression over named features, persisted as a table of coefficients.

The optimum does not depend on row partitioning or ordering, so scores are reproducible across runs. The
coefficients are easy to audit, and scoring is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    rint,
    try_divide,
)

from ledgersift import scratch
from ledgersift.functions.nulls import coalesce_zero
from ledgersift.operators.frames import create_single_row_df
from ledgersift.sources.warehouse import Table, Warehouse

Features = Mapping[str, Column]

_TOLERANCE = 1e-4
# Round the weights to remove floating-point noise, which varies with task completion order.
_WEIGHT_DIGITS = 4
_SCORE_BINS = 10_000


def fit(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    features: Features,
    label_col: str,
    l2_penalty: float,
) -> None:
    """Fit and save a model on rows where ``label_col`` is 0 or 1. All weights are 0 if either class is missing."""
    vector = array_to_vector(array(*map(_to_numeric_feature, features.values())))
    labelled_df = df.filter(col(label_col).isin(0, 1)).select(
        vector.alias("features"), col(label_col).alias("label")
    )
    training_set = scratch.checkpoint(
        labelled_df, positives=count_if(col("label") == 1)
    )
    coefficients = [0.0] * (1 + len(features))
    if 0 < training_set.metrics["positives"] < training_set.row_count:
        model = LogisticRegression(regParam=l2_penalty, tol=_TOLERANCE).fit(
            training_set.rows
        )
        coefficients = [model.intercept, *model.coefficients]
    intercept, *weights = (
        round(float(weight), _WEIGHT_DIGITS) for weight in coefficients
    )
    weight_map = map_from_arrays(lit(list(features)), lit(weights))
    warehouse.replace(
        table,
        create_single_row_df(warehouse.spark, intercept=intercept, weights=weight_map),
    )


def probability(warehouse: Warehouse, table: Table, features: Features) -> Column:
    """Return the stored model's predicted probability of the positive class."""
    model = warehouse.read(table).first()
    if model.weights.keys() != features.keys():
        raise LookupError(
            f"'{table.name}' was trained on other features; train it again."
        )
    log_odds = sum(
        (
            _to_numeric_feature(value) * model.weights[name]
            for name, value in features.items()
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))


def areas_under_roc(
    df: DataFrame, score_cols: Sequence[str], label_col: str
) -> dict[str, float | None]:
    """Return the ROC AUC of each score column. Scores are expected to range from 0 to 1.

    Uses a fine-grained histogram instead of sorting the scores. Scores in the same bin tie, and ties count as 0.5.
    """
    bins = [
        rint(col(name).cast("double") * _SCORE_BINS).alias(name) for name in score_cols
    ]
    histograms_df = (
        df.select(label_col, *bins)
        .unpivot(label_col, list(score_cols), "score", "bin")
        .groupBy("score", "bin")
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("score").orderBy("bin"))
        - col("negatives") / 2
    )
    auc = try_divide(try_divide(F.sum("wins"), F.sum("positives")), F.sum("negatives"))
    auc_df = (
        histograms_df.withColumn("wins", col("positives") * negatives_below)
        .groupBy("score")
        .agg(auc)
    )
    return dict.fromkeys(score_cols) | dict(auc_df.collect())


def log_magnitude(column: Column | str) -> Column:
    """Apply a log1p transform to an amount or count. Negative and null values are treated as 0."""
    return log1p(greatest(column, lit(0)))


def _to_numeric_feature(feature: Column) -> Column:
    return coalesce_zero(feature.cast("double"))
