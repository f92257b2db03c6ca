"""Compare graph algorithms with brute-force references on small graphs with hubs, long chains and edge-case rows."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ledgersift import schemas, scratch
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.network import (
    chains,
    clusters,
    communities,
    cycles,
    risk,
    similarity,
)
from ledgersift.operators.network.edges import (
    add_reverse_edges,
    build_non_self_transfer_edges,
)
from ledgersift.operators.queue import CASE_KEY, daily_queue
from ledgersift.sources.inputs import read_transaction_log
from tests.helpers import (
    create_df,
    create_log_df,
    collect_row_counts,
    saved_plans,
    collect_unique_rows,
    tx,
)

NON_EDGE_TRANSACTIONS = [
    tx(1, "self", "self", balance=0.0),
    tx(1, None, "n1", balance=0.0),
    tx(1, "n1", None, balance=0.0),
    tx(1, "n1", "merchant", kind="PAYMENT", balance=0.0),
    tx(1, "n1", "refunded", amount=-5.0, balance=0.0),
    tx(1, "n1", "unknown", amount=math.nan, balance=0.0),
]


def generate_random_edges(seed, n_nodes, n_edges):
    rng = random.Random(seed)
    names = ["", "a:b", "😀", "Ｚ", *(f"n{i}" for i in range(n_nodes))]
    return [tuple(rng.sample(names, 2)) for _ in range(n_edges)] + [
        ("hub", name) for name in rng.sample(names, 15)
    ]


def build_chain_edges(prefix, length):
    return list(itertools.pairwise(f"{prefix}{i:03}" for i in range(length)))


def find_reachable_nodes(edges):
    reachable = {node: {node} for edge in edges for node in edge}
    while any(not reachable[dst] <= reachable[src] for src, dst in edges):
        for src, dst in edges:
            reachable[src] |= reachable[dst]
    return reachable


def create_queue_df(spark, *subjects):
    return create_df(
        spark, [{"subject_entity_id": subject} for subject in subjects], schemas.QUEUE
    )


def test_clusters_match_connected_components(spark):
    edges = generate_random_edges(1, 120, 60) + build_chain_edges("c", 150)
    queued = {"c000", "c149", "n1"}
    log_df = create_log_df(
        spark,
        [tx(None, *edge, balance=0.0) for edge in edges]
        + NON_EDGE_TRANSACTIONS
        + [tx(1, "c000", "unflagged")],
    )
    result_df = clusters.cluster_signal_accounts(
        balance_signals(log_df), create_queue_df(spark, *queued, "c000", None)
    )
    components = find_reachable_nodes(edges + [edge[::-1] for edge in edges])
    assert collect_unique_rows(result_df) == {
        (node, min(members), len(members), len(members & queued))
        for node, members in components.items()
    }


def test_high_node_count_prevents_broadcast_despite_small_byte_size(spark):
    edges_df = spark.range(60_000).selectExpr("2 * id AS src", "2 * id + 1 AS dst")
    with saved_plans() as plans:
        components_df = clusters.connected_components(edges_df)
    assert {"Broadcast" in plan for plan in plans} == {False}
    component_stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_unique_rows(component_stats_df) == {
        (2 * i, 2 * i + 1, 2) for i in range(60_000)
    }


def test_circular_flow_groups_match_daily_strongly_connected_components(spark):
    linked_cycles = [
        *build_chain_edges("r", 30),
        ("r029", "r000"),
        ("r005", "s000"),
        *build_chain_edges("s", 3),
        ("s002", "s000"),
    ]
    edges_by_day = {
        -24: linked_cycles,
        0: generate_random_edges(2, 40, 75) * 2,
        24: [("n1", "n2")],
        48: [("n2", "n1")],
    }
    expected = set()
    for day, edges in edges_by_day.items():
        reachable = find_reachable_nodes(edges)
        for node, targets in reachable.items():
            if (
                len(
                    component := {
                        target for target in targets if node in reachable[target]
                    }
                )
                > 1
            ):
                internal_amount = sum(
                    100.0 for edge in edges if component.issuperset(edge)
                )
                expected.add(
                    (day, node, min(component), len(component), internal_amount)
                )
    rows = (
        [tx(day, *edge) for day, edges in edges_by_day.items() for edge in edges]
        + [tx(None, "n2", "n1")]
        + NON_EDGE_TRANSACTIONS
    )
    assert (
        collect_unique_rows(
            cycles.find_circular_flow_groups(create_log_df(spark, rows))
        )
        == expected
    )


def test_long_cycle_converges_in_far_fewer_iterations_than_nodes(spark):
    cycle_df = spark.range(600).selectExpr("id AS src", "(id + 1) % 600 AS dst")
    with mock.patch.object(scratch, "spool", wraps=scratch.spool) as spool_spy:
        components_df = cycles.find_strongly_connected_components(cycle_df)
    assert list(collect_row_counts(components_df, "component").values()) == [600]
    assert spool_spy.call_count < 50


def test_long_chain_is_found_in_few_iterations(spark):
    log_df = create_log_df(
        spark,
        [tx(hop // 3, *edge) for hop, edge in enumerate(build_chain_edges("c", 500))]
        + NON_EDGE_TRANSACTIONS,
    )
    with mock.patch.object(scratch, "spool", wraps=scratch.spool) as spool_spy:
        chains_df = chains.find_layering_chains(log_df)
    assert collect_unique_rows(chains_df) == {
        (1, "c000", 0, 100.0, 499, 499, 499, "c499", 166, 100.0)
    }
    assert spool_spy.call_count < 15


def test_chain_is_detected_despite_unrelated_transfers(spark):
    rows = [
        tx(1, "a", "b", 300_000.0),
        tx(2, "decoy", "b", 1.0),
        tx(3, "b", "c", 290_000.0),
        tx(3, "larger", "c", 900_000.0),
        tx(3, "c", "d", 280_000.0),
        tx(26, "d", "e", 252_000.0),
        tx(50, "e", "too late", 252_000.0),
    ]
    assert collect_unique_rows(
        chains.find_layering_chains(create_log_df(spark, rows))
    ) == {(1, "a", 1, 300_000.0, 4, 4, 6, "e", 26, 252_000.0)}


def test_risk_matches_reference_power_iteration_when_hubs_are_sharded(spark):
    rng = random.Random(3)
    seeds = {"hub", "n2", "dead end"}
    transfers = [
        (*edge, rng.uniform(1, 99))
        for edge in [*generate_random_edges(3, 30, 70), ("n2", "dead end"), ("x", "y")]
    ]
    total_sent = Counter()
    for src, _, amount in transfers:
        total_sent[src] += amount
    expected = {
        node: (node in seeds) / len(seeds)
        for transfer in transfers
        for node in transfer[:2]
    }
    for _ in range(20):
        inflow = Counter()
        for src, dst, amount in transfers:
            inflow[dst] += 0.85 * expected[src] * amount / total_sent[src]
        expected = {
            node: inflow[node] + (node in seeds) * (1 - inflow.total()) / len(seeds)
            for node in expected
        }

    log_df = create_log_df(
        spark, [tx(None, *transfer) for transfer in transfers] + NON_EDGE_TRANSACTIONS
    )
    result = collect_unique_rows(
        risk.propagate_case_risk(
            log_df, create_queue_df(spark, *seeds, "absent", None), links_per_shard=4
        )
    )
    assert {account: score for account, _, score in result} == pytest.approx(
        expected, abs=1e-14
    )
    assert {account for account, is_seed, _ in result if is_seed} == seeds


def test_risk_is_zero_without_seeds(spark):
    result_df = risk.propagate_case_risk(
        create_log_df(spark, [tx(1, "a", "b")]), create_queue_df(spark, "other")
    )
    assert collect_unique_rows(result_df) == {("a", False, 0.0), ("b", False, 0.0)}


def test_communities_recover_cliques_connected_by_a_hub(spark):
    cliques = [[f"{letter}{i}" for i in range(6)] for letter in "abcdefgh"]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [("hub", clique[0]) for clique in cliques] + [("a1", "leaf"), ("x", "y")]
    log_df = create_log_df(
        spark, [tx(1, *edge) for edge in edges] + NON_EDGE_TRANSACTIONS
    )
    result_df = communities.detect_transfer_communities(
        log_df, create_queue_df(spark, "x", "x", "a1", None)
    )
    accounts = {row.account_id: row for row in result_df.collect()}

    members = defaultdict(set)
    for account, row in accounts.items():
        members[row.community_id] |= {account} - {"hub"}
    expected = [[*cliques[0], "leaf"], *cliques[1:], ["x", "y"]]
    assert sorted(sorted(group) for group in members.values() if group) == expected
    assert (
        accounts["y"].community_rank,
        accounts["y"].queued_share,
        accounts["y"].inner_share,
    ) == (1, 0.5, 1.0)
    assert (accounts["leaf"].community_rank, accounts["leaf"].queued_accounts) == (2, 1)


def test_each_hub_merges_with_exactly_one_of_many_tied_pairs(spark):
    edges = [(f"hub{i % 6}", f"a{i}") for i in range(120)]
    edges += [(f"a{i}", f"b{i}") for i in range(120)] * 60
    original_best_communities = communities._best_communities

    def choose_with_iteration_limit(links, nodes, penalty, pass_number):
        assert pass_number < 12
        return original_best_communities(links, nodes, penalty, pass_number)

    with mock.patch.object(
        communities, "_best_communities", choose_with_iteration_limit
    ):
        result_df = communities.detect_transfer_communities(
            create_log_df(spark, [tx(1, *edge) for edge in edges]),
            create_queue_df(spark),
        )
    assert collect_row_counts(result_df, "community_size") == {(3,): 18, (2,): 228}


def test_sample_ledger_communities_have_high_modularity_and_consistent_metrics(
    spark, small_ledger
):
    log_df = read_transaction_log(spark, small_ledger)
    accounts_pdf = communities.detect_transfer_communities(
        log_df, daily_queue(balance_cases(balance_signals(log_df)))
    ).toPandas()
    edges_pdf = add_reverse_edges(build_non_self_transfer_edges(log_df)).toPandas()
    membership = accounts_pdf.set_index("account_id").community_id
    is_internal = (
        edges_pdf.src.map(membership) == edges_pdf.dst.map(membership)
    ).groupby(edges_pdf.src.map(membership))
    modularity = (
        is_internal.sum() / len(edges_pdf) - (is_internal.size() / len(edges_pdf)) ** 2
    ).sum()
    assert sorted(membership.index) == sorted(set(edges_pdf.src))
    assert modularity > 0.5
    edge_counts = Counter(
        zip(edges_pdf.src.map(membership), edges_pdf.dst.map(membership), strict=True)
    )
    volume = is_internal.size()
    assert all(
        count <= volume[a] * volume[b] / len(edges_pdf) + 1e-6
        for (a, b), count in edge_counts.items()
        if a != b
    )

    members = accounts_pdf.groupby("community_id")
    ranked_pdf = members.first().sort_values("community_rank")
    assert ranked_pdf.inner_share.to_dict() == pytest.approx(
        is_internal.mean().to_dict()
    )
    assert ranked_pdf.queued_share.to_dict() == pytest.approx(
        members.is_queued.mean().to_dict()
    )
    assert list(ranked_pdf.community_rank) == list(range(1, len(ranked_pdf) + 1))
    assert ranked_pdf.queued_share.is_monotonic_decreasing


@pytest.mark.parametrize("threshold", [0.6, 0.35])
def test_similarity_join_returns_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng, receivers = random.Random(4), {}
    for group, size in enumerate([4, 5, 6, 9, 11, 13, 19, 22, 60]):
        base_receivers = {f"r{i}" for i in rng.sample(range(150), size)}
        for member in range(8):
            sampled_receivers = {
                receiver
                for receiver in sorted(base_receivers)
                if rng.random() > member / 25
            }
            receivers[f"s{group}{member}"] = sampled_receivers | {
                "busy",
                *(f"r{rng.randrange(300)}" for _ in range(member // 3)),
            }
    expected = {
        (a, b, len(receivers[a] & receivers[b]), jaccard)
        for a, b in itertools.combinations(
            sorted(sender for sender in receivers if len(receivers[sender]) >= 5), 2
        )
        if (
            jaccard := len(receivers[a] & receivers[b])
            / len(receivers[a] | receivers[b])
        )
        >= threshold
    }
    log_df = create_log_df(
        spark,
        [
            tx(None, sender, receiver)
            for sender in receivers
            for receiver in receivers[sender]
        ]
        * 2
        + NON_EDGE_TRANSACTIONS,
    )
    assert (
        collect_unique_rows(
            similarity.find_similar_counterparty_sets(log_df, min_similarity=threshold)
        )
        == expected
    )


def make_candidate_lookup(lookup_spy):
    (candidates_df,) = (
        call.args[0]
        for call in lookup_spy.call_args_list
        if "both_sizes" in call.args[0].columns
    )
    return candidates_df


def test_candidate_count_is_bounded_for_low_cardinality_receivers(spark):
    rng, n_accounts = random.Random(5), 6000
    receivers = {f"s{i}": rng.sample(range(60), 5) for i in range(n_accounts)}
    log_df = create_log_df(
        spark,
        [
            tx(1, sender, f"agent{agent}")
            for sender in receivers
            for agent in receivers[sender]
        ],
    )
    senders_by_subset = defaultdict(list)
    for sender in sorted(receivers):
        for subset in itertools.combinations(sorted(receivers[sender]), 4):
            senders_by_subset[subset].append(sender)
    expected = {
        pair
        for senders in senders_by_subset.values()
        for pair in itertools.combinations(senders, 2)
    }
    with mock.patch.object(similarity, "Lookup", wraps=similarity.Lookup) as lookup_spy:
        assert (
            collect_unique_rows(
                similarity.find_similar_counterparty_sets(log_df),
                "account_a",
                "account_b",
            )
            == expected
        )
    assert make_candidate_lookup(lookup_spy).count() < 5 * (n_accounts + len(expected))


def test_identical_sets_are_deduplicated_before_search_without_losing_pairs(spark):
    receivers = {f"s{i}": set(range(5 + i % 2)) for i in range(120)}
    log_df = create_log_df(
        spark,
        [
            tx(1, sender, f"agent{agent}")
            for sender in receivers
            for agent in receivers[sender]
        ],
    )
    expected = {
        (a, b, len(receivers[a] & receivers[b]))
        for a, b in itertools.combinations(sorted(receivers), 2)
    }
    with mock.patch.object(similarity, "Lookup", wraps=similarity.Lookup) as lookup_spy:
        pairs_df = similarity.find_similar_counterparty_sets(log_df)
    assert collect_row_counts(
        pairs_df, "account_a", "account_b", "shared_receivers"
    ) == dict.fromkeys(expected, 1)
    assert make_candidate_lookup(lookup_spy).count() == 1


def simulate_hourly_fund_flow(rows, case_row):
    """Simulate hourly account balances and return where one transfer's funds end up: held, cashed out or untraced."""
    valid_rows = [
        row
        for row in rows
        if row["step"] is not None and row["amount"] > 0 and row["type"] != "REVERSAL"
    ]
    balance = Counter()
    tainted = Counter()
    destinations = Counter()
    accounts = sorted(
        {row[column] for row in valid_rows for column in ("nameorig", "namedest")}
        - {None}
    )
    for step, account in itertools.product(range(12), accounts):
        step_rows = [row for row in valid_rows if row["step"] == step]
        originated_rows = [row for row in step_rows if row["nameorig"] == account]
        payments = [row for row in originated_rows if row["type"] != "CASH_IN"]
        receipts = [
            row
            for row in step_rows
            if row["namedest"] == account and row["type"] in ("TRANSFER", "PAYMENT")
        ]
        inflow = sum(
            row["amount"]
            for row in receipts
            + [row for row in originated_rows if row["type"] == "CASH_IN"]
        )
        outflow = sum(row["amount"] for row in payments)
        tainted_balance = tainted[account]
        available_funds = max(
            [
                balance[account] + inflow,
                outflow,
                *(row["oldbalanceorg"] or 0 for row in originated_rows),
            ]
        )
        balance[account] = available_funds - outflow
        for row in payments:
            tainted_amount = tainted_balance * row["amount"] / available_funds
            tainted[account] -= tainted_amount
            if row["type"] == "CASH_OUT":
                destinations["CASHED_OUT", account, row["tx_rowid"]] += tainted_amount
            elif row["namedest"] is None:
                destinations["UNTRACED", account, None] += tainted_amount
            else:
                tainted[row["namedest"]] += (
                    row["amount"] if row is case_row else tainted_amount
                )
    destinations.update(
        {("HELD", account, None): amount for account, amount in tainted.items()}
    )
    return {
        destination: amount
        for destination, amount in destinations.items()
        if amount >= 0.005
    }
