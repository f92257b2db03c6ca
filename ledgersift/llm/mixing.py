"""Train linear models over hashed features using iterative parameter mixing (McDonald et al., NAACL 2010).

Each task trains a local copy of the weights on one shard of the examples, and the copies are averaged.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgersift import scratch
from ledgersift.llm.chunks import HASH_BASE
from ledgersift.llm.tasks import Columns, map_batches

N_SHARDS = 4


class Adagrad:
    """Sparse gradient ascent on a weight matrix, with per-weight step sizes that decay as squared gradients accumulate."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self.weights = weights.copy()
        self._rate = rate
        self._squares = np.ones_like(weights)

    def step(self, row_indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply ``gradients[i]`` to weight row ``row_indices[i]``, summing the gradients for duplicate indices."""
        unique_rows, inverse_indices = np.unique(row_indices, return_inverse=True)
        summed_gradients = np.column_stack(
            [np.bincount(inverse_indices, column) for column in gradients.T]
        )
        self._squares[unique_rows] += summed_gradients**2
        self.weights[unique_rows] += (
            self._rate * summed_gradients / np.sqrt(self._squares[unique_rows])
        )


EpochFn = Callable[[Adagrad, Iterator[pa.RecordBatch], np.random.Generator], None]


def hash_features(
    templates: Sequence[np.ndarray], n_bits: int, first_template: int = 0
) -> np.ndarray:
    """Hash each feature template's values to weight matrix row indices. The result has one row per template."""
    feature_indices = np.empty((len(templates), len(templates[0])), np.int64)
    for template_index, values in enumerate(templates):
        hashes = (
            values.astype(np.uint64, copy=False) * HASH_BASE
            + np.uint64(first_template + template_index)
        ) * HASH_BASE
        feature_indices[template_index] = (hashes ^ (hashes >> 32)) * HASH_BASE >> (
            64 - n_bits
        )
    return feature_indices


def sum_feature_weights(weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    """Look up the weights at the indices returned by ``hash_features`` and sum them across templates."""
    return sum(weights.take(indices, axis=0) for indices in feature_indices)


def fit_by_parameter_mixing(
    examples: DataFrame,
    epoch_fn: EpochFn,
    shape: tuple[int, int],
    rate: float,
    epochs: int,
) -> np.ndarray:
    """Train deterministically on rows with ``doc_id`` and ``text``. Only the weights are collected to the driver."""
    row_hash = xxhash64("doc_id", "text")
    partitioned = examples.repartitionById(
        N_SHARDS, pmod(row_hash, lit(N_SHARDS)).cast("int")
    ).sortWithinPartitions(row_hash)
    shards = scratch.checkpoint(partitioned.withColumn("seed", row_hash)).rows
    weights = np.zeros(shape, np.float32)
    for epoch in range(epochs):
        weights = _train_and_average_shards(shards, epoch_fn, weights, rate, epoch)
    return weights


def _train_and_average_shards(
    shards: DataFrame, epoch_fn: EpochFn, weights: np.ndarray, rate: float, epoch: int
) -> np.ndarray:
    broadcast_weights = shards.sparkSession.sparkContext.broadcast(weights)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if first_batch := next(batches, None):
            learner = Adagrad(broadcast_weights.value, rate)
            rng = np.random.default_rng([epoch, abs(first_batch["seed"][0].as_py())])
            epoch_fn(learner, itertools.chain([first_batch], batches), rng)
            yield {"weights": [learner.weights.tobytes()]}

    shard_weights = [
        np.frombuffer(row.weights, np.float32)
        for row in map_batches(shards, train_shard, "weights binary").collect()
    ]
    broadcast_weights.unpersist()
    return (
        np.mean(shard_weights, axis=0).reshape(weights.shape)
        if shard_weights
        else weights
    )
