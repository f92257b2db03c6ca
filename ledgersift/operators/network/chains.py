"""Layering detection: chains of transfers in which each account forwards nearly all of the amount it received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, struct

from ledgersift.functions.nulls import coalesce_zero, all_not_null
from ledgersift.operators.joins import SpooledLookup
from ledgersift.operators.matching import with_earlier_match
from ledgersift.operators.network.edges import build_non_self_transfer_edges
from ledgersift.settings import DEFAULT_SETTINGS, STEPS_PER_DAY, RuleSettings


def find_layering_chains(
    transactions: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    span: int = STEPS_PER_DAY,
    min_hops: int = 3,
) -> DataFrame:
    """Return one row per chain of at least ``min_hops`` transfers, with its root transfer and its deepest one.

    A transfer's parent is one that its sender received within ``span`` steps and of which it forwards between
    ``drain_ratio`` and 100%. If several qualify, the first in the latest step is used. Transfers can share a
    parent, so ``transfer_count`` can exceed ``hops``, the length of the longest branch.
    """
    deepest_transfer = max_by(
        struct("tx_rowid", "dst", "step", "amount"), struct("distance", "tx_rowid")
    )
    chains = (
        _resolve_chain_roots(_find_chain_links(transactions, settings, span))
        .groupBy("first_tx_rowid", "origin_account", "first_step", "first_amount")
        .agg(
            deepest_transfer.alias("last"),
            (F.max("distance") + 1).alias("hops"),
            (count("*") + 1).alias("transfer_count"),
        )
    )
    last_fields = {
        "last_tx_rowid": "tx_rowid",
        "end_account": "dst",
        "last_step": "step",
        "last_amount": "amount",
    }
    qualifying_chains = chains.filter(col("hops") >= min_hops)
    return qualifying_chains.withColumns(
        {name: col("last")[field] for name, field in last_fields.items()}
    ).drop("last")


def _find_chain_links(
    transactions: DataFrame, settings: RuleSettings, span: int
) -> DataFrame:
    """Return the transfers that have a parent transfer, with the parent in the struct ``earlier``.

    Within a step a parent must have a lower row id than its child, so chains are acyclic.
    """
    transfers = build_non_self_transfer_edges(transactions, carry=["tx_rowid"]).filter(
        all_not_null("step")
    )
    incoming = transfers.select(
        col("src").alias("sender"),
        col("dst").alias("src"),
        "tx_rowid",
        "step",
        "amount",
    )
    matched = with_earlier_match(
        transfers, incoming, ["src"], (settings.drain_ratio, 1), span - 1
    )
    parent_fields = {
        "first_tx_rowid": "tx_rowid",
        "origin_account": "sender",
        "first_step": "step",
        "first_amount": "amount",
    }
    parent = struct(
        *[col("earlier")[field].alias(name) for name, field in parent_fields.items()]
    )
    return matched.withColumn("earlier", parent).drop("src")


def _resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Replace ``earlier`` with the fields of the chain's root transfer, and add the ``distance`` from the root.

    Uses pointer jumping: each iteration replaces a transfer's ``earlier`` with that ancestor's own ``earlier``,
    doubling the distance covered. A chain of a thousand transfers therefore needs ten iterations.
    """
    links = links.withColumns(
        {"distance": lit(1).cast("long"), "has_jumped": lit(True)}
    )
    while (
        state := SpooledLookup(links, ["tx_rowid"], jumps=count_if("has_jumped"))
    ).metrics["jumps"]:
        ancestors = state.select("earlier", "distance").renamed(
            tx_rowid="via", earlier="further", distance="gain"
        )
        links = ancestors.join(
            state.rows.withColumn("via", col("earlier.first_tx_rowid")), "left"
        )
        updates = {
            "earlier": coalesce("further", "earlier"),
            "distance": col("distance") + coalesce_zero("gain"),
            "has_jumped": all_not_null("gain"),
        }
        links = links.withColumns(updates).select(state.rows.columns)
    return state.rows.select("*", "earlier.*").drop("earlier", "has_jumped")
