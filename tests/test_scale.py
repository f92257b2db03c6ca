"""Scalability tests for large, skewed tables: physical plan shape and hot key splitting."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from ledgersift.operators import joins, quality, ranking, velocity
from ledgersift.operators.profiles import account_day_profile
from ledgersift.plans import stages
from ledgersift.queries import triage, workload
from ledgersift.sources import tables
from ledgersift.sources.inputs import read_transaction_log
from tests.helpers import (
    run_reference_sql,
    configured,
    get_executed_plan,
    create_log_df,
    collect_row_counts,
    collect_unique_rows,
    tx,
)


@pytest.fixture
def skewed(spark):
    return spark.range(0, 6000, numPartitions=12).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key",
        "hash(id) % 10 AS value",
    )


def test_signals_use_filter_pushdown_and_column_pruning_without_shuffle(
    spark, small_ledger
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(triage.compute_signals_from_log(spark, small_ledger))
    assert "Exchange" not in plan
    assert "In(type, [CASH_OUT,TRANSFER])" in plan
    assert "memo" not in plan


def test_queue_applies_partial_top_k_before_shuffling_by_day(spark, small_ledger):
    plan = get_executed_plan(triage.compute_queue_from_log(spark, small_ledger))
    _, before_day_shuffle, before_case_shuffle = plan.split("Exchange")
    assert "200, Partial" in before_day_shuffle
    assert "partial_count" in before_case_shuffle


def test_profiles_are_aggregated_without_sorting(spark, small_ledger):
    assert "Sort" not in get_executed_plan(
        account_day_profile(read_transaction_log(spark, small_ledger))
    )


def test_queries_with_two_branches_scan_the_log_once(spark, small_ledger):
    sliding_alerts = velocity.compute_sliding_velocity_alerts(
        read_transaction_log(spark, small_ledger)
    )
    assert get_executed_plan(sliding_alerts).count("FileScan") == 1
    assert (
        get_executed_plan(workload.below_threshold_sample(spark, small_ledger)).count(
            "FileScan"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name_length", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_byte_limit(spark, skewed, name_length, join):
    names = spark.range(50).selectExpr(
        "id AS key", f"repeat('x', {name_length}) AS name"
    )
    with configured(
        spark,
        {
            joins.BROADCAST_LIMIT_CONF: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert join in get_executed_plan(joins.lookup_join(skewed, names, ["key"]))


@pytest.mark.parametrize(("name_length", "is_small"), [(10, True), (1000, False)])
def test_stored_lookup_measures_uncompressed_size_without_copying(
    spark, tmp_path, name_length, is_small
):
    spark.range(50).selectExpr(
        "id AS key", f"repeat('x', {name_length}) AS name"
    ).write.parquet(f"{tmp_path}/names")
    names = spark.read.parquet(f"{tmp_path}/names")
    with configured(spark, {joins.BROADCAST_LIMIT_CONF: "10000"}):
        lookup = joins.StoredLookup(names, ["key"])
    assert (lookup.row_count, lookup.is_small) == (50, is_small)
    assert lookup.rows.inputFiles() == names.inputFiles()


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_is_split_when_joined_to_its_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_many_to_many_join_spreads_hot_key_across_tasks(spark, skewed):
    right_df = spark.range(200).selectExpr("id AS other_id", "id % 4 AS key")
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = joins.ShardedJoinInput(skewed, ["key"], rows_per_shard=50).join(
            joins.Lookup(right_df, ["key"])
        )
        rows_per_partition = collect_row_counts(joined, spark_partition_id())
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4
    assert collect_unique_rows(joined, "id", "other_id") == collect_unique_rows(
        skewed.join(right_df, "key"), "id", "other_id"
    )


def test_large_day_partition_is_written_by_multiple_tasks(spark, warehouse):
    log = spark.range(0, 2**20, 100).selectExpr(
        "id AS tx_rowid", "if(id < 1000, 0L, 24L) AS step"
    )
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), warehouse.update() as update:
        stages.store_transactions(update, log)
    small_day_file_count, large_day_file_count = (
        len(warehouse.read(tables.TRANSACTIONS, {day}).inputFiles()) for day in (0, 24)
    )
    assert small_day_file_count == 1
    assert large_day_file_count > 2


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_distributed_row_number_matches_window_function(spark, skewed, keys):
    order = [desc("value"), "id"]
    expected = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_unique_rows(
            ranking.with_row_number(skewed, keys, order, "rank")
        ) == collect_unique_rows(expected)


def test_large_top_n_spreads_hot_key_across_tasks(spark, skewed):
    order = [desc("value"), "id"]
    expected = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        top_n_df = ranking.top_n_per_group(skewed, ["key"], order, 1500, "rank")
        assert (
            len(collect_row_counts(top_n_df.filter("key = 0"), spark_partition_id()))
            > 2
        )
    assert collect_unique_rows(top_n_df) == collect_unique_rows(
        expected.filter("rank <= 1500")
    )


def test_distributed_prefix_sum_matches_window_function(spark, skewed):
    expected = skewed.withColumn(
        "before", F.sum("value").over(Window.orderBy("key", "id")) - col("value")
    )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_unique_rows(
            ranking.with_exclusive_prefix_sum(skewed, ["key", "id"], "value", "before")
        ) == collect_unique_rows(expected)


@pytest.mark.parametrize("chunk_bits", [2, 9])
def test_balance_continuity_is_checked_across_chunk_boundaries(
    spark, awkward_ledger, chunk_bits
):
    breaks = quality.balance_continuity_breaks(
        read_transaction_log(spark, awkward_ledger), chunk_bits
    )
    assert (
        collect_row_counts(breaks)
        == run_reference_sql("balance_continuity_breaks", awkward_ledger)[1]
    )


def test_as_of_join_finds_the_latest_event_in_the_span(spark):
    steps = random.Random(6).sample(range(-60, 60), 20)
    events = create_log_df(spark, [tx(step, "A") for step in steps]).selectExpr(
        "nameorig", "step AS event_step"
    )
    log = create_log_df(
        spark,
        [
            tx(step, sender)
            for step in [None, *range(-70, 70)]
            for sender in ("A", "B", None)
        ],
    )
    matched = joins.join_latest_event(
        log, events, ["nameorig"], "step", "event_step", span=5
    )
    latest_event_by_step = {
        step + delay: step for step in sorted(steps) for delay in range(5)
    }
    assert collect_unique_rows(matched, "step", "event_step") == set(
        latest_event_by_step.items()
    )
