"""Test SimHash fingerprints and near-duplicate groups against brute force, including skewed buckets."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id, xxhash64

from ledgersift.llm import queries, simhash, tables
from ledgersift.llm.hamming import find_spanning_edges
from ledgersift.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from ledgersift.operators.joins import BROADCAST_LIMIT_CONF
from tests.helpers import (
    configured,
    get_executed_plan,
    collect_row_counts,
    saved_plans,
    collect_unique_rows,
)
from tests.llm.corpus import documents, create_df, collect_by_doc_id, prose


def fingerprint_of(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return [min(components[node]) for node in nodes]


def test_query_matches_all_pairs_comparison(spark, any_corpus):
    texts = collect_by_doc_id(
        tables.read_documents(spark, any_corpus), "doc_id", "text"
    )
    simhashes = {doc_id: fingerprint_of(text) for doc_id, text in texts}
    near_pairs = [
        pair
        for pair in combinations(simhashes, 2)
        if (simhashes[pair[0]] ^ simhashes[pair[1]]).bit_count() <= 3
    ]
    expected = list(
        zip(
            (f"{value:016x}" for value in simhashes.values()),
            compute_reference_components(simhashes, near_pairs),
        )
    )
    assert (
        collect_by_doc_id(
            queries.near_duplicates(spark, any_corpus), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 256), (3, 4), (1, 2), (4, 16)]
)
def test_repeated_bucket_reindexing_preserves_connected_components(
    spark, max_distance, bucket_rows
):
    rng, values = random.Random(max_distance), {0, 1 << 63, (1 << 64) - 1}
    for bits in [range(64)] * 4 + [
        range(32),
        range(32, 64),
        range(48, 64),
        range(8, 16),
        range(24, 40),
    ]:
        centre = rng.getrandbits(64)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            for _ in range(40)
        }
    signed = [value - (value >> 63 << 64) for value in values]
    near_pairs = {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    edges = find_spanning_edges(
        create_df(spark, zip(signed), "fingerprint long"), max_distance, bucket_rows
    )
    assert compute_reference_components(
        signed, collect_row_counts(edges)
    ) == compute_reference_components(signed, near_pairs)


def test_dense_cluster_produces_few_edges(spark):
    dense_cluster = spark.range(1 << 12).withColumnRenamed("id", "fingerprint")
    edges = collect_row_counts(find_spanning_edges(dense_cluster, 3))
    assert edges.total() < 10 << 12
    assert {node for edge in edges for node in edge} == set(range(1 << 12))


def test_fingerprint_probes_are_not_broadcast_despite_small_size_estimate(spark):
    fingerprints = spark.range(2000).select(xxhash64("id").alias("fingerprint"))
    assert "Broadcast" not in get_executed_plan(find_spanning_edges(fingerprints, 3))


def test_groups_are_not_broadcast_when_measured_size_exceeds_limit(spark):
    texts = [prose(i // 3, 300) + " more" * (i % 3) for i in range(45)]
    simhashes = dict(enumerate(map(fingerprint_of, texts)))
    near_pairs = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 3
    ]
    with configured(spark, {BROADCAST_LIMIT_CONF: "-1"}), saved_plans() as plans:
        groups = find_near_duplicate_groups(documents(spark, texts))
    assert set(re.findall(r"\w+Join", "".join(plans))) == {"SortMergeJoin"}
    assert collect_by_doc_id(groups, "component_id") == compute_reference_components(
        simhashes, near_pairs
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    long_text = prose(1, 3000)
    text_a = prose(2)
    text_b = prose(3)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (9, long_text.upper()),
        (None, long_text),
        (1, text_a),
        (1, text_a),
        (1, text_b),
    ]
    rows += [(None, prose(4)), (None, prose(4)), (7, None), (6, " ")]
    deduplicated = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string")
    )
    assert collect_unique_rows(deduplicated) == {
        (3, long_text + " more"),
        (1, text_a),
        (1, text_b),
        (None, prose(4)),
        (6, " "),
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_duplicates_are_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_MAX_HOT", 10)
    text = "if(id % 2 = 0, 'the same again', concat('pair ', id DIV 4)) AS text"
    docs = spark.range(0, 2400, numPartitions=6).selectExpr("id AS doc_id", text)
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.files.minPartitionNum": "6"},
    ):
        groups = find_near_duplicate_groups(docs)
        rows_per_task = collect_row_counts(
            groups.withColumn("task", spark_partition_id()).filter("component_id = 0"),
            "task",
        )
    assert max(rows_per_task.values()) <= rows_per_task.total() / 3
    assert collect_by_doc_id(groups, "component_id") == [
        doc_id // 4 * 4 + 1 if doc_id % 2 else 0 for doc_id in range(2400)
    ]
