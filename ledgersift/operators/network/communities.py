"""Community detection on the transfer network using the Louvain method (Blondel et al., 2008).

Modularity discounts edges to high-degree accounts, so a payout hub does not pull the whole
network into one community, as it would under plain label propagation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from ledgersift import scratch
from ledgersift.functions.nulls import coalesce_false, coalesce_zero
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import Lookup, SpooledLookup, lookup_join
from ledgersift.operators.network.edges import (
    add_reverse_edges,
    build_non_self_transfer_edges,
)
from ledgersift.operators.queue import queued_accounts
from ledgersift.operators.ranking import with_row_number

# Multiplied by a 32-bit hash, this perturbs a gain in its ninth digit, enough to break ties deterministically.
_TIE_BREAK_SCALE = 1e-18
# Gains below this value (in units of transfers) are rounding error and are treated as ties.
_MIN_GAIN = 1e-6
# Once two passes improve modularity by less than this, moving whole communities at the next level is faster.
_CONVERGENCE_THRESHOLD = 1e-3


def detect_transfer_communities(
    transactions: DataFrame, queue: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign each account in the transfer network to a community, and rank communities by share of queued accounts.

    The edge weight is the number of transfers between two accounts. ``inner_share`` is the fraction of its members'
    transfers that stays inside a community. Communities are merged level by level until no merge would increase
    modularity. A higher ``resolution`` produces smaller, denser communities.
    """
    grouped_edges = add_reverse_edges(
        build_non_self_transfer_edges(transactions)
    ).groupBy("src", "dst")
    graph, _, metrics = scratch.spool(
        grouped_edges.agg(count("*").alias("weight")), weight=F.sum("weight")
    )
    penalty = resolution / (metrics["weight"] or 1)
    pass_numbers = itertools.count()
    assignments = _merge_leaf_nodes(graph)
    members = assignments.rows.select(col("node").alias("account_id"), "node")
    while assignments:
        graph, members = _coarsen_graph(graph, members, assignments)
        with scratch.discarding_spools(graph.sparkSession):
            assignments = _move_nodes(graph, penalty, pass_numbers)

    members = members.join(queued_accounts(queue), "account_id", "left").withColumn(
        "is_queued", coalesce_false("is_queued")
    )
    members = scratch.spool(members).rows
    communities = _describe(members, graph)
    rank_order = [desc("queued_share"), desc("community_size"), "community_id"]
    ranked = with_row_number(communities, [], rank_order, "community_rank")
    summary_columns = [name for name in communities.columns if name != "node"]
    return lookup_join(members, ranked, ["node"]).select(
        "account_id", "is_queued", "community_rank", *summary_columns
    )


def _coarsen_graph(
    graph: DataFrame, members: DataFrame, assignments: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Collapse each ``community`` in ``assignments`` into one node, in the graph and the account-to-node mapping."""
    relabelled = assignments.renamed(node="dst", community="to").join(
        assignments.renamed(node="src", community="from").join(graph)
    )
    coarse_graph = (
        relabelled.groupBy("from", "to").agg(F.sum("weight")).toDF(*graph.columns)
    )
    members = assignments.join(members).select(
        "account_id", col("community").alias("node")
    )
    return scratch.advance_state(graph, coarse_graph).rows, members


def _merge_leaf_nodes(graph: DataFrame) -> Lookup:
    """Assign numeric community ids. Leaf nodes take their only neighbour's id, which modularity always favours."""
    only_neighbour = when(count("*") == 1, F.min("dst")).alias("leader")
    nodes = graph.groupBy(col("src").alias("node")).agg(only_neighbour)
    nodes = Lookup(with_row_number(nodes, [], ["node"], "number"), ["node"])
    with_neighbour = nodes.renamed(
        node="leader", leader="partner", number="leader_number"
    ).join(nodes.rows, "left")
    # Two leaf nodes connected to each other both take the smaller id.
    leaf_community = least(
        "leader_number", when(col("partner").isNotNull(), col("number"))
    )
    return Lookup(
        with_neighbour.select(
            "node", coalesce(leaf_community, "number").alias("community")
        ),
        ["node"],
    )


def _move_nodes(
    graph: DataFrame, penalty: float, pass_numbers: Iterator[int]
) -> Lookup | None:
    """Run the local moving phase: starting from singletons, move each ``node`` to its best neighbouring ``community``.

    Returns the assignment with the highest modularity seen, or None if no node gains from any move. The first
    moves always increase modularity, so every level terminates and reduces the number of nodes.
    """
    links = graph.withColumnRenamed("src", "node")
    degrees = links.groupBy("node").agg(F.sum("weight").alias("degree"))
    nodes = best_assignments = Lookup(
        degrees.withColumns({"community": col("node"), "is_waiting": lit(True)}),
        ["node"],
    )
    links = links.filter(col("node") != col("dst"))
    gains = []
    pre_move_metrics = {
        "rise": F.sum("own_gain") / F.sum("degree"),
        "restless": count_if("could_gain"),
    }
    while True:
        choices = _best_communities(links, nodes, penalty, next(pass_numbers))
        updated = SpooledLookup(
            _accept_moves(choices, penalty), ["node"], **pre_move_metrics
        )
        if not gains and not updated.metrics["restless"]:
            return None
        gains.append(updated.metrics["rise"])
        best_assignments = nodes if gains[-1] == max(gains) else best_assignments
        if (
            not updated.metrics["restless"]
            or len(gains) > 2
            and 0 < max(gains) < max(gains[:-2]) + _CONVERGENCE_THRESHOLD
        ):
            return Lookup(best_assignments.rows.select("node", "community"), ["node"])
        nodes = updated.select("degree", "community", "is_waiting")


def _best_communities(
    links: DataFrame, nodes: Lookup, penalty: float, pass_number: int
) -> DataFrame:
    """Select the community with the highest modularity gain for each node, from its ``own`` and the open ones.

    All nodes update simultaneously, which can cause oscillation. To prevent this, a hash splits the communities
    into open ones, which accept nodes, and closed ones, whose members may leave. The next pass swaps the
    roles. A community with no member waiting to leave is always open. ``own_gain`` and ``could_gain``
    describe the node before its move, regardless of which communities are open.
    """
    is_own = col("community") == col("own")
    is_open = col("is_open")
    degree = col("degree")
    labelled_links = (
        nodes.select("community")
        .renamed(node="dst")
        .join(nodes.renamed(community="own").join(links))
    )
    candidates = (
        union_by_name(
            [
                labelled_links,
                nodes.rows.withColumns({"own": col("community"), "weight": lit(0)}),
            ]
        )
        .groupBy("node", "degree", "own", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    is_open_by_hash = (
        pmod(xxhash64(lit(pass_number // 2), "community"), lit(2)) == pass_number % 2
    )
    volumes = nodes.rows.groupBy("community").agg(
        F.sum(degree).alias("volume"),
        (is_open_by_hash | ~bool_or("is_waiting")).alias("is_open"),
    )
    gain = col("weight") - penalty * degree * (
        col("volume") - is_own.cast("int") * degree
    )
    score = (
        gain * (1 + F.hash("node", "community") * _TIE_BREAK_SCALE)
        + is_own.cast("int") * _MIN_GAIN
    )
    eligible_score = when(is_own | is_open, score)
    best_community = when(bool_or(is_own & is_open), col("own")).otherwise(
        max_by("community", eligible_score)
    )
    candidates = candidates.join(
        broadcast(volumes) if nodes.is_small else volumes, "community"
    )
    return candidates.groupBy("node", "degree", "own").agg(
        best_community.alias("community"),
        max_by(gain, eligible_score).alias("gain"),
        F.max(when(is_own, gain)).alias("own_gain"),
        (~max_by(is_own, score)).alias("could_gain"),
    )


def _accept_moves(choices: DataFrame, penalty: float) -> DataFrame:
    """Rank moves into each community by net gain per degree, and accept those that still gain after the preceding ones.

    Each node that joins a community reduces the gain for the next. If all neighbours of a hub joined it based on
    their individual gains, modularity would decrease.
    """
    current_community = col("own")
    degree = col("degree")
    net_gain = col("gain") - col("own_gain")
    # Each node that stays gets its own window partition, so a large community does not skew a single task.
    move_window = Window.partitionBy(
        "community", when(col("community") == current_community, col("node"))
    )
    preceding_volume = (
        F.sum(degree).over(move_window.orderBy(desc(net_gain / degree), "node"))
        - degree
    )
    new_community = when(
        net_gain > penalty * degree * preceding_volume, col("community")
    ).otherwise(current_community)
    is_waiting = (col("could_gain") & (col("community") == current_community)).alias(
        "is_waiting"
    )
    assignments = choices.withColumn("community", new_community)
    return assignments.select(
        "node", "degree", "community", is_waiting, "own_gain", "could_gain"
    )


def _describe(members: DataFrame, graph: DataFrame) -> DataFrame:
    inner_weight = coalesce_zero(F.sum(when(col("node") == col("dst"), col("weight"))))
    communities = union_by_name(
        [members, graph.withColumnRenamed("src", "node")]
    ).groupBy("node")
    return communities.agg(
        F.min("account_id").alias("community_id"),
        count("account_id").alias("community_size"),
        count_if("is_queued").alias("queued_accounts"),
        (count_if("is_queued") / count("account_id")).alias("queued_share"),
        (inner_weight / F.sum("weight")).alias("inner_share"),
    )
