"""Circular flow detection using the strongly connected components of each day's transfer network."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from ledgersift import scratch
from ledgersift.functions.money import money_sum
from ledgersift.functions.nulls import all_not_null
from ledgersift.functions.steps import window_start
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import Lookup, SpooledLookup, lookup_join
from ledgersift.operators.network.edges import (
    add_reverse_edges,
    build_non_self_transfer_edges,
)
from ledgersift.settings import DEFAULT_SETTINGS, RuleSettings

# Trimming has stalled when a pass leaves more than this fraction of the edges.
_STALL_RATIO = 0.75


def find_circular_flow_groups(
    transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the accounts on a transfer cycle each day, with their group's id, size and internal transfer total."""
    daily_edges = build_non_self_transfer_edges(transactions).filter(
        all_not_null("step")
    )
    daily_edges = daily_edges.select(
        window_start("step", settings.day_steps).alias("day_start_step"),
        "src",
        "dst",
        "amount",
    )
    intermediaries = _get_intermediate_nodes(
        daily_edges, "day_start_step"
    ).withColumnRenamed("node", "account_id")
    accounts = Lookup(
        intermediaries.withColumn("node", monotonically_increasing_id()),
        ["day_start_step", "account_id"],
    )
    indexed_edges = accounts.renamed(account_id="src", node="from").join(daily_edges)
    indexed_edges = accounts.renamed(account_id="dst", node="to").join(indexed_edges)
    edges = scratch.spool(
        indexed_edges.select("from", "to", "amount").toDF("src", "dst", "amount")
    ).rows

    components = Lookup(
        find_strongly_connected_components(edges.drop("amount").distinct()), ["node"]
    )
    members = components.join(accounts.rows)
    groups = union_by_name(
        [members, _filter_same_label_edges(edges, components, "component")]
    ).groupBy("component")
    group_stats = groups.agg(
        F.min("account_id").alias("group_id"),
        count("account_id").alias("group_size"),
        money_sum("amount").alias("inner_amount"),
    )
    return lookup_join(members, group_stats, ["component"]).select(
        "day_start_step", "account_id", *group_stats.columns[1:]
    )


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` on a cycle of ``src``-``dst`` edges to a representative node of its ``component``.

    The graph is reduced by trimming sources and sinks and, when that stalls, by splitting it by reachability.
    """
    remaining = scratch.spool(_trim_sources_and_sinks(edges))
    components = [edges.select("src", "dst").toDF("node", "component").limit(0)]
    for seed in itertools.count():
        if not remaining.row_count:
            return union_by_name(components)
        previous_count = remaining.row_count
        remaining = scratch.advance_state(
            remaining.rows, _trim_sources_and_sinks(remaining.rows)
        )
        if remaining.row_count > _STALL_RATIO * previous_count:
            resolved_components, unresolved_edges = _split_by_reachability(
                remaining.rows, seed
            )
            components.append(scratch.checkpoint(resolved_components).rows)
            remaining = scratch.advance_state(remaining.rows, unresolved_edges)


def _get_intermediate_nodes(edges: DataFrame, *keys: str) -> DataFrame:
    """Return each ``node`` with both incoming and outgoing edges."""
    edges_by_node = add_reverse_edges(edges).groupBy(*keys, col("src").alias("node"))
    return (
        edges_by_node.agg(
            (F.min("is_reversed") != F.max("is_reversed")).alias("passes")
        )
        .filter("passes")
        .drop("passes")
    )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of nodes that only send or only receive."""
    intermediaries = Lookup(_get_intermediate_nodes(edges), ["node"])
    return intermediaries.renamed(node="dst").join(
        intermediaries.renamed(node="src").join(edges, "left_semi"), "left_semi"
    )


def _filter_same_label_edges(
    edges: DataFrame, nodes: Lookup, label_column: str
) -> DataFrame:
    """Keep edges whose endpoints have the same value in ``label_column``, and add that column to the result."""
    labelled = nodes.renamed(node="dst", **{label_column: "_dst_label"}).join(
        nodes.renamed(node="src").join(edges)
    )
    return labelled.filter(col(label_column) == col("_dst_label")).drop("_dst_label")


def _split_by_reachability(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Label each node with its minimum ancestor and minimum descendant under a random node ordering.

    All nodes in a component get the same label pair, so edges between different pairs can be dropped. If both labels
    are the same node, that node's component is resolved. Returns the resolved components and the remaining edges.
    """
    ancestor = min_by("first", "is_reversed")
    descendant = max_by("first", "is_reversed")
    label_pair = struct(
        ancestor.alias("ancestor"), descendant.alias("descendant")
    ).alias("pair")
    with scratch.discarding_spools(edges.sparkSession):
        labels = Lookup(
            _propagate_min_labels(add_reverse_edges(edges), seed)
            .groupBy("node")
            .agg(label_pair),
            ["node"],
        )
    same_label_edges = _filter_same_label_edges(edges, labels, "pair")
    is_resolved = col("pair.ancestor") == col("pair.descendant")
    components = (
        same_label_edges.filter(is_resolved)
        .select("src", "pair.ancestor")
        .toDF("node", "component")
        .distinct()
    )
    return components, same_label_edges.filter(~is_resolved).select("src", "dst")


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Propagate the label with the smallest hash along the edges, separately in each direction, until convergence.

    Only labels that changed in the previous pass are sent along the edges. Each node also reads the label of the
    node its own label points to (pointer jumping), so a label crosses a long chain in a logarithmic number of passes.
    """
    node_key = ["is_reversed", "node"]
    src_key = ["is_reversed", "src"]
    nodes = edges.select(
        "is_reversed", explode(array("src", "dst")).alias("node")
    ).distinct()
    labels = SpooledLookup(
        nodes.withColumns({"first": col("node"), "is_new": lit(True)}), node_key
    )
    while True:
        src_labels = labels.renamed(node="src")
        shortcuts = labels.rows.select("is_reversed", "first", "node").toDF(
            *src_key, "dst"
        )
        messages = union_by_name(
            [src_labels.join(edges).filter("is_new"), src_labels.join(shortcuts)]
        ).withColumnRenamed("dst", "node")
        min_label = min_by("first", xxhash64(lit(seed), "first"))
        candidates = union_by_name(
            [messages, labels.rows.withColumn("held", col("first"))]
        ).groupBy(node_key)
        updated_labels = candidates.agg(
            min_label.alias("first"), (min_label != F.max("held")).alias("is_new")
        )
        labels = SpooledLookup(updated_labels, node_key, changed=count_if("is_new"))
        if not labels.metrics["changed"]:
            return labels.rows
