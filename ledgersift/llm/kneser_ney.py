"""Interpolated modified Kneser-Ney estimation (Chen and Goodman, 1998) as Spark aggregations.

Symbols are bytes, so a model has an open vocabulary, supports scripts without spaces, and has no hot keys: at most
256 n-grams share a context or a suffix. An n-gram of up to seven symbols is packed losslessly into one long,
``gram``: a marker bit followed by the symbols in text order.

A model is a table of ``gram``, ``own`` (the discounted probability) and ``backoff`` (the backoff weight), where
``P(gram) = own(gram) + backoff(context of gram) * P(gram without its first symbol)``, with the uniform
distribution as the base case. Missing n-grams default to an ``own`` of 0 and a ``backoff`` of 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from ledgersift import scratch
from ledgersift.operators.joins import lookup_join

MAX_ORDER = 7
N_SYMBOLS = 256

# Discounts for counts of one, two, and three or more.
Discounts = tuple[float, float, float]

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class NgramCounts(NamedTuple):
    """Rows of ``order``, ``gram`` and ``count`` for all orders, with each order's discounts."""

    rows: DataFrame
    discounts: Mapping[int, Discounts]


def pack_ngrams(symbols: np.ndarray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte, left-padding the input with zeros."""
    padded = np.concatenate([np.zeros(8, np.uint8), symbols])
    return truncate_ngrams(
        np.ndarray(len(symbols), ">i8", padded, offset=1, strides=(1,)).astype(
            np.int64
        ),
        order,
    )


def truncate_ngrams(grams: np.ndarray | Column, order: int) -> np.ndarray | Column:
    """Keep the last ``order`` symbols of each n-gram."""
    marker_bit = 1 << 8 * order
    return (
        grams.bitwiseAND(marker_bit - 1).bitwiseOR(marker_bit)
        if isinstance(grams, Column)
        else grams & (marker_bit - 1) | marker_bit
    )


def context_of(grams: np.ndarray | Column) -> np.ndarray | Column:
    """Return each n-gram's context by dropping its last symbol."""
    return shiftright(grams, 8) if isinstance(grams, Column) else grams >> 8


def get_backoff_keys(grams: np.ndarray, order: int) -> np.ndarray:
    """Return the distinct model lookup keys needed to score these n-grams."""
    suffixes = np.concatenate(
        [grams[:0], *[truncate_ngrams(grams, length) for length in range(1, order + 1)]]
    )
    return (
        pa.array(np.concatenate([suffixes, context_of(suffixes)])).unique().to_numpy()
    )


def compute_adjusted_counts(highest_order_counts: DataFrame, order: int) -> NgramCounts:
    """Sum ``count`` per ``gram`` and add continuation counts (distinct preceding symbols) for the lower orders."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {MAX_ORDER}.")
    lengths = range(1, order + 1)
    gram = col("gram")
    total = F.sum("count").alias("count")
    suffixes = array(
        *[
            struct(lit(n).alias("order"), truncate_ngrams(gram, n).alias("gram"))
            for n in lengths
        ]
    )
    raw_counts = (
        highest_order_counts.select(inline(suffixes), "count")
        .groupBy("order", "gram")
        .agg(total)
    )
    highest_order_entry = when(col("order") == order, struct("order", "gram", "count"))
    continuation_entry = get(suffixes, col("order") - 2).withField(
        "count", lit(1).cast("long")
    )
    contributions = raw_counts.select(
        inline(array(highest_order_entry, continuation_entry))
    ).dropna()
    counts_of_counts = {
        f"n_{length}_{count}": count_if(
            (col("order") == length) & (col("count") == count)
        )
        for length in lengths
        for count in (1, 2, 3, 4)
    }
    rows, _, metrics = scratch.spool(
        contributions.groupBy("order", "gram").agg(total), **counts_of_counts
    )
    return NgramCounts(
        rows,
        {
            n: estimate_discounts([metrics[f"n_{n}_{count}"] for count in (1, 2, 3, 4)])
            for n in lengths
        },
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> Discounts:
    """Estimate discounts from the number of n-grams seen 1, 2, 3 and 4 times, falling back to defaults on sparse data."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    d1, d2, d3_plus = (
        count
        - (count + 1) * ratio * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return (d1, d2, d3_plus) if min(d1, d2, d3_plus) > 0 else _FALLBACK_DISCOUNTS


def estimate(counts: NgramCounts) -> DataFrame:
    """Build a model by discounting every count and assigning each context's leftover mass to the next lower order."""
    discounts = lit(
        [list(counts.discounts[order]) for order in sorted(counts.discounts)]
    )
    discount = discounts[col("order") - 1][least("count", lit(3)) - 1]
    context_window = Window.partitionBy("context")
    total = F.sum("count").over(context_window)
    weights = (
        counts.rows.filter(col("count") > 0)
        .withColumn("context", context_of(col("gram")))
        .select(
            "gram",
            "context",
            ((col("count") - discount) / total).cast("float").alias("own"),
            (F.sum(discount).over(context_window) / total)
            .cast("float")
            .alias("backoff"),
        )
    )
    null_float = lit(None).cast("float")
    gram_entry = struct("gram", "own", null_float.alias("backoff"))
    context_entry = struct(
        col("context").alias("gram"), null_float.alias("own"), "backoff"
    )
    entries = weights.select(inline(array(gram_entry, context_entry)))
    merged = entries.groupBy("gram").agg(
        F.max("own").alias("own"), F.max("backoff").alias("backoff")
    )
    return merged.fillna({"own": 0.0, "backoff": 1.0})


def with_probability(rows: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Join with the model to add the ``probability`` of each n-gram's last symbol. ``gram`` must be unique in ``rows``."""
    suffixes = [truncate_ngrams(col("gram"), length) for length in range(1, order + 1)]
    lookups = rows.select(
        "*",
        posexplode(array(*suffixes, *map(context_of, suffixes))).alias("step", "key"),
    )
    model_entries = lookup_join(
        model.withColumnRenamed("gram", "key"),
        lookups.select("key").distinct(),
        ["key"],
    )

    def get_step_value(step: int, column_name: str, default: float) -> Column:
        return coalesce(
            F.max(when(col("step") == step, col(column_name))), lit(default)
        )

    probability = lit(1 / N_SYMBOLS)
    for step in range(order):
        probability = (
            get_step_value(step, "own", 0.0)
            + get_step_value(order + step, "backoff", 1.0) * probability
        )
    return (
        lookup_join(lookups, model_entries, ["key"], "left")
        .groupBy(rows.columns)
        .agg(probability.alias("probability"))
    )


class PartialModel:
    """A task's in-memory subset of a model, holding the ``get_backoff_keys`` rows for the n-grams to score."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("gram")
        self._grams = np.append(rows["gram"].to_numpy(), np.iinfo(np.int64).max)
        self._own = np.append(rows["own"].to_numpy().astype(float), 0.0)
        self._backoff = np.append(rows["backoff"].to_numpy().astype(float), 1.0)

    def probabilities(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        if order == 0:
            return np.full(len(grams), 1 / N_SYMBOLS)
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        lower_order_probs = self.probabilities(
            truncate_ngrams(distinct_grams, order - 1), order - 1
        )
        interpolated = (
            self._own[self._find(distinct_grams)]
            + self._backoff[self._find(context_of(distinct_grams))] * lower_order_probs
        )
        return interpolated.take(encoded.indices.to_numpy())

    def _find(self, grams: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._grams, grams)
        return np.where(self._grams[indices] == grams, indices, -1)
