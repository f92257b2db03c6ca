"""Connected components of accounts linked by flagged transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgersift import scratch
from ledgersift.operators.joins import BoundedLookup, Lookup, lookup_join
from ledgersift.operators.network.edges import (
    add_reverse_edges,
    build_non_self_transfer_edges,
)
from ledgersift.operators.queue import queued_accounts


def cluster_signal_accounts(signals: DataFrame, queue: DataFrame) -> DataFrame:
    """Return each linked account with its cluster's id (the minimum account id), size and queued account count."""
    components = connected_components(
        build_non_self_transfer_edges(signals, "subject_entity_id").select("src", "dst")
    )
    members = components.withColumnRenamed("node", "account_id")
    clusters = (
        lookup_join(members, queued_accounts(queue), ["account_id"], "left")
        .groupBy("component")
        .agg(
            F.min("account_id").alias("cluster_id"),
            count("*").alias("cluster_size"),
            count("is_queued").alias("cluster_queued_accounts"),
        )
    )
    return lookup_join(members, clusters, ["component"]).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``src``-``dst`` to a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every iteration merges each node into a
    nearby one, chosen by a reseeded hash order. This removes a constant fraction of the nodes for any topology,
    so even a very long path takes a logarithmic number of iterations, each on a smaller graph.
    """
    remaining_edges = scratch.spool(_normalize_edges(edges, "src", "dst"))
    contractions: list[Lookup] = []
    while not contractions or remaining_edges.row_count:
        merge_targets = _find_merge_targets(
            remaining_edges.rows, seed=len(contractions)
        )
        contractions.append(merge_targets)
        relabelled = merge_targets.renamed(node="src", component="new_src").join(
            remaining_edges.rows
        )
        relabelled = merge_targets.renamed(node="dst", component="new_dst").join(
            relabelled
        )
        remaining_edges = scratch.advance_state(
            remaining_edges.rows, _normalize_edges(relabelled, "new_src", "new_dst")
        )

    resolved = contractions.pop()
    while contractions:
        previous_mapping = contractions.pop().rows
        composed = resolved.renamed(node="component", component="final").join(
            previous_mapping, "left"
        )
        final_component = coalesce("final", "component").alias("component")
        resolved = BoundedLookup(composed.select("node", final_component), ["node"])
    return resolved.rows


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    without_self_loops = edges.filter(col(src_col) != col(dst_col))
    return without_self_loops.select(
        least(src_col, dst_col).alias("src"), greatest(src_col, dst_col).alias("dst")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> Lookup:
    """Map each node to its lowest-hash neighbour or that node's lowest-hash neighbour, whichever hashes lower.

    Looking two hops ahead contracts a star subgraph in a single iteration.
    """

    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("order"), col(node_col).alias("node")
        )

    neighbours = add_reverse_edges(edges).groupBy(col("src").alias("node"))
    one_hop = BoundedLookup(
        neighbours.agg(F.min(hash_sort_key("dst")).getField("node").alias("near")),
        ["node"],
    )
    two_hop = one_hop.renamed(node="near", near="far").join(one_hop.rows)
    target = least(hash_sort_key("near"), hash_sort_key("far")).getField("node")
    return BoundedLookup(two_hop.select("node", target.alias("component")), ["node"])
