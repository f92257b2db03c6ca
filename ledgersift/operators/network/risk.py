"""Risk propagation from queued accounts using personalised PageRank, weighted by transfer amount.

Risk that returns to the queued accounts is held in a virtual restart node, which has copies of all their links.
Each iteration is then a single join and aggregation, and needs no global total from the previous iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from ledgersift import scratch
from ledgersift.functions.nulls import coalesce_false, coalesce_zero, all_not_null
from ledgersift.operators.frames import create_single_row_df, union_by_name
from ledgersift.operators.joins import Lookup
from ledgersift.operators.network.edges import (
    add_reverse_edges,
    build_non_self_transfer_edges,
)
from ledgersift.operators.queue import queued_accounts

LINKS_PER_SHARD = 10_000

_RESTART_NODE = -1
_SHARD_KEY = ["sender", "shard"]
_ITERATIONS_PER_CHECKPOINT = 5
_MIN_SHARDS_PER_PARTITION = 3


def propagate_case_risk(
    transactions: DataFrame,
    queue: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute a risk score for each account that sends or receives transfers, using queued accounts as seeds.

    In each iteration an account passes a ``damping`` fraction of its risk to its receivers in proportion to the
    amount sent, and all other risk returns to the seeds. The links are partitioned once and never reshuffled.
    To limit skew, a hub's links are split into shards and its risk is replicated to each shard.
    """
    edges = (
        build_non_self_transfer_edges(transactions)
        .groupBy("src", "dst")
        .agg(F.sum("amount").alias("weight"))
    )
    edges = scratch.spool(edges).rows
    accounts = Lookup(
        _index_accounts(edges, queue, links_per_shard),
        ["account_id"],
        links=F.sum("links"),
        seeds=count_if("is_seed"),
        seed_links=F.sum(when(col("is_seed"), col("links"))),
    )
    num_seeds = accounts.metrics["seeds"]
    if not num_seeds:
        return accounts.rows.select("account_id", "is_seed", lit(0.0).alias("risk"))

    restart_shards = accounts.metrics["seed_links"] // links_per_shard + 1
    num_partitions = min(
        int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        accounts.metrics["links"] // (links_per_shard * _MIN_SHARDS_PER_PARTITION) + 1,
    )
    links = _build_sharded_links(edges, accounts, damping, restart_shards)
    links = (
        links.repartition(num_partitions, *_SHARD_KEY)
        .sortWithinPartitions(*_SHARD_KEY)
        .persist()
    )
    try:
        inflows, _, metrics = _run_power_iteration(
            links, damping, restart_shards, iterations
        )
    finally:
        links.unpersist()
    risk = coalesce_zero("inflow") + col("is_seed").cast("int") * (
        metrics["returned"] / num_seeds
    )
    return accounts.rows.join(inflows, "node", "left").select(
        "account_id", "is_seed", risk.alias("risk")
    )


def _index_accounts(
    edges: DataFrame, queue: DataFrame, links_per_shard: int
) -> DataFrame:
    """Assign node ids and count outgoing links: one per receiver, or one to the restart node for a dangling node."""
    outgoing_weight = when(~col("is_reversed"), col("weight"))
    return (
        add_reverse_edges(edges)
        .groupBy(col("src").alias("account_id"))
        .agg(
            F.sum(outgoing_weight).alias("sent"),
            greatest(count(outgoing_weight), lit(1)).alias("links"),
        )
        .join(queued_accounts(queue), "account_id", "left")
        .select(
            "account_id",
            "sent",
            "links",
            monotonically_increasing_id().alias("node"),
            ceil(col("links") / links_per_shard).alias("shards"),
            coalesce_false("is_queued").alias("is_seed"),
        )
    )


def _build_sharded_links(
    edges: DataFrame, accounts: Lookup, damping: float, restart_shards: int
) -> DataFrame:
    """Return each link from ``sender`` to ``node``, with its ``share`` of the sender's risk and its ``shard``."""
    senders = accounts.renamed(account_id="src", node="sender", shards="sender_shards")
    receivers = accounts.select("node", "shards").renamed(account_id="dst")
    transfer_links = receivers.join(senders.join(edges)).withColumn(
        "share", col("weight") / col("sent") * damping
    )
    to_restart_columns = {
        "node": lit(_RESTART_NODE),
        "shards": lit(restart_shards),
        "share": lit(damping),
    }
    links = union_by_name(
        [
            transfer_links,
            senders.rows.filter(~all_not_null("sent")).withColumns(to_restart_columns),
        ]
    )
    restart_links = links.filter("is_seed").withColumns(
        {
            "sender": lit(_RESTART_NODE),
            "sender_shards": lit(restart_shards),
            "share": col("share") / accounts.metrics["seeds"],
        }
    )
    shard = pmod(xxhash64("src", "dst"), "sender_shards").alias("shard")
    return union_by_name([links, restart_links]).select(
        "sender", shard, "node", "shards", "share"
    )


def _run_power_iteration(
    links: DataFrame, damping: float, restart_shards: int, iterations: int
) -> scratch.MaterializedResult:
    """Return the risk ``inflow`` of each reached node, with the restart node's inflow as the ``returned`` metric."""
    inflows = create_single_row_df(
        links.sparkSession, node=_RESTART_NODE, shards=restart_shards, inflow=1.0
    )
    # Total risk is 1, so the teleport mass is the same in every iteration.
    teleport_mass = inflows.withColumn("inflow", lit(1 - damping))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            inflows = scratch.checkpoint(inflows).rows
        replicated = inflows.selectExpr(
            "node AS sender", "explode(sequence(0, shards - 1)) AS shard", "inflow"
        )
        contributions = links.join(replicated.hint("merge"), _SHARD_KEY).selectExpr(
            "node", "shards", "inflow * share AS inflow"
        )
        inflows = (
            contributions.union(teleport_mass)
            .groupBy("node", "shards")
            .agg(F.sum("inflow").alias("inflow"))
        )
    return scratch.checkpoint(
        inflows, returned=F.sum(when(col("node") == _RESTART_NODE, col("inflow")))
    )
