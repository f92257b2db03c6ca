"""Link 64-bit fingerprints within a Hamming distance using multi-index hashing (Norouzi et al., CVPR 2012).

Fingerprints within distance ``d`` differ by at most ``d // 2`` bits in one of their two halves. Each half is
therefore used as a bucket key: every fingerprint probes the small Hamming ball around its own key, and candidates
are verified on all 64 bits. Near-duplicates skew the bucket sizes, so oversized buckets are recursively reindexed
on the bits that their members do not share. This bounds the candidates per probe without losing any links.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    size,
    struct,
)

from ledgersift.llm.tasks import Columns, map_batches
from ledgersift.operators.joins import BoundedLookup

# A bucket is keyed by the offset of its free bits (the range where members may differ) and the value of all other bits.
_BUCKET_KEYS = ["free_at", "key"]
_MAX_EDGES_IN_MEMORY = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = 256
) -> DataFrame:
    """Return ``src``-``dst`` edges between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would. Each task reduces its
    verified pairs to a spanning forest. Buckets larger than ``max_bucket_rows`` are reindexed; this threshold
    affects only the query plan.
    """
    if not 0 <= max_distance <= 7 or max_bucket_rows < 2:
        raise ValueError(
            "max_distance must lie between 0 and 7, and bucket_rows must be at least 2."
        )
    entries = fingerprints.select("fingerprint", lit(0).alias("free_at"))
    probes = entries.withColumn("key", col("fingerprint"))
    matches = []
    for width in (32, 16, 8, 4, 2, 1):
        entries = _split_by_segment(entries, width).select(
            "fingerprint", "free_at", _bucket_key(col("fingerprint"), width)
        )
        probes = _expand_hamming_balls(
            _split_by_segment(probes, width), width, max_distance
        )
        if width == 32:
            # Hamming distance is symmetric, so only the fingerprint with the greater key needs to probe.
            probes = probes.filter(col("key") <= _bucket_key(col("fingerprint"), width))
        skewed_buckets = BoundedLookup(
            entries.groupBy(_BUCKET_KEYS)
            .count()
            .filter(col("count") > max_bucket_rows),
            _BUCKET_KEYS,
        )
        non_skewed_entries = (
            skewed_buckets.join(entries, "left_anti")
            if skewed_buckets.row_count
            else entries
        )
        matches.append(_verify_candidates(probes, non_skewed_entries, max_distance))
        if not skewed_buckets.row_count:
            break
        entries = skewed_buckets.join(entries, "left_semi")
        probes = skewed_buckets.join(probes, "left_semi")
    return map_batches(
        functools.reduce(DataFrame.unionByName, matches),
        _build_spanning_forests,
        "src long, dst long",
    )


def _split_by_segment(df: DataFrame, width: int) -> DataFrame:
    """Split the free bits in half and emit a row per half, using it as the lookup segment and leaving the other free."""
    low = col("free_at")
    high = col("free_at") + width
    halves = [
        struct(fixed.alias("segment_at"), free.alias("free_at"))
        for fixed, free in ((low, high), (high, low))
    ]
    return df.select(*df.drop("free_at").columns, inline(array(*halves)))


def _bucket_key(value: Column, width: int) -> Column:
    free_mask = call_function(
        "shiftleft", lit((1 << width) - 1).cast("long"), col("free_at")
    )
    return value.bitwiseAND(bitwise_not(free_mask)).alias("key")


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Extend each probe's key with every segment value within half of its remaining distance budget."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    parent_free_mask = lit(-1 if width == 32 else (1 << 2 * width) - 1).cast("long")
    parent_free_mask = call_function(
        "shiftleft", parent_free_mask, least("segment_at", "free_at")
    )
    flipped_bits = (
        col("key")
        .bitwiseXOR(col("fingerprint"))
        .bitwiseAND(bitwise_not(parent_free_mask))
    )
    expanded = probes.withColumn(
        "flip", explode(lit(np.array(flip_masks, np.int64)).cast("array<long>"))
    )
    expanded = expanded.filter(
        bit_count(flipped_bits) + 2 * bit_count("flip") <= max_distance
    )
    flip_mask = call_function("shiftleft", col("flip"), col("segment_at"))
    return expanded.select(
        "fingerprint",
        "free_at",
        _bucket_key(
            col("fingerprint").bitwiseXOR(flipped_bits.bitwiseOR(flip_mask)), width
        ),
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    def is_within_distance(candidate: Column) -> Column:
        return bit_count(candidate.bitwiseXOR(col("fingerprint"))).between(
            1, max_distance
        )

    buckets = entries.groupBy(_BUCKET_KEYS).agg(
        collect_list("fingerprint").alias("members")
    )
    # Force a sort-merge join: the planner uses pre-explode size estimates for both sides and would broadcast the probes.
    candidates = probes.join(buckets.hint("merge"), _BUCKET_KEYS)
    return candidates.select(
        "fingerprint", F.filter("members", is_within_distance).alias("near")
    ).filter(size("near") > 0)


def _build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        sources = np.repeat(
            batch["fingerprint"].to_numpy(),
            pc.list_value_length(batch["near"]).to_numpy(),
        )
        edges = _to_star_edges(
            np.hstack([edges, [sources, batch["near"].flatten().to_numpy()]])
        )
        if edges.shape[1] > _MAX_EDGES_IN_MEMORY:
            yield {"src": edges[0], "dst": edges[1]}
            edges = edges[:, :0]
    yield {"src": edges[0], "dst": edges[1]}


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with an edge to its smallest node from every other node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]
