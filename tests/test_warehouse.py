"""Tests for atomic warehouse updates and data skipping on lookups."""

import shutil
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ledgersift import Warehouse, schemas, scratch
from ledgersift.plans import stages
from ledgersift.sources import tables
from ledgersift.sources.files import Folder
from ledgersift.sources.warehouse import ConcurrentUpdateError, MissingTableError, Table
from tests.helpers import Stopped, create_df, create_log_df, collect_unique_rows, tx

LOG = Table("log", schemas.TRANSACTIONS, "step")
UNPARTITIONED_TABLE = Table("undated", schemas.TRANSACTIONS)


@pytest.fixture
def sent(spark):
    return lambda sender, *steps: create_log_df(
        spark, [tx(step, sender) for step in steps]
    )


def stored(warehouse, table=LOG):
    return collect_unique_rows(warehouse.read(table), "nameorig", "step")


def test_aborted_update_leaves_all_tables_unchanged(warehouse, sent):
    warehouse.replace(LOG, sent("old", 1))
    with pytest.raises(Stopped), warehouse.update() as update:
        update.replace(LOG, sent("new", 2))
        update.replace(UNPARTITIONED_TABLE, sent("new", 2))
        assert stored(update) == {("new", 2)}
        assert stored(warehouse) == {("old", 1)}
        raise Stopped
    assert stored(warehouse) == {("old", 1)}
    with pytest.raises(MissingTableError, match="undated"):
        warehouse.read(UNPARTITIONED_TABLE)


def test_partition_overwrite_leaves_other_partitions_unchanged(warehouse, sent):
    warehouse.replace(LOG, sent("old", None, -30, 1, 25, 50))
    before = warehouse.snapshot()
    with warehouse.update() as update:
        update.replace(LOG, sent("new", None, 2, 26), days={None, 24, 48})
    assert stored(warehouse) == {("new", None), ("old", -30), ("old", 1), ("new", 26)}
    assert warehouse.snapshot().paths(LOG, {-24, 0}) == before.paths(LOG, {-24, 0})
    assert len(stored(before)) == 5


def test_table_can_be_replaced_with_empty_dataframe(warehouse, sent):
    warehouse.replace(LOG, sent("old", 1))
    assert warehouse.replace(LOG, sent("new")).row_count == 0
    assert stored(warehouse) == set()
    assert warehouse.read(LOG).dtypes == sent("new").dtypes


def test_schema_mismatch_is_rejected(warehouse, sent):
    with pytest.raises(ValueError, match="'log' holds"):
        warehouse.replace(LOG, sent("new", 1).withColumn("amount", lit("ten")))


def test_concurrent_updates_conflict_only_on_the_same_table(spark, warehouse, sent):
    other_writer = Warehouse(spark, warehouse.folder.root)
    with warehouse.update() as update:
        update.replace(LOG, sent("first", 1))
        other_writer.replace(UNPARTITIONED_TABLE, sent("second", 1))
    with pytest.raises(ConcurrentUpdateError), warehouse.update() as update:
        update.append(UNPARTITIONED_TABLE, sent("loser", 1))
        other_writer.replace(UNPARTITIONED_TABLE, sent("winner", 1))
    assert stored(warehouse) | stored(warehouse, UNPARTITIONED_TABLE) == {
        ("first", 1),
        ("winner", 1),
    }


@pytest.mark.parametrize(
    "table", [LOG, UNPARTITIONED_TABLE], ids=lambda table: table.name
)
def test_compaction_preserves_rows_and_marks_old_folders_unused(warehouse, sent, table):
    with warehouse.update() as update:
        for sender in "abc":
            update.append(table, sent(sender, None, 1))
    before = warehouse.snapshot()
    with warehouse.update() as update:
        update.compact(table)
    after = warehouse.snapshot()
    assert stored(after, table) == stored(before, table)
    assert after.revision(table) == before.revision(table)
    assert len(after.paths(table)) == len(after.days(table))
    assert (len(before.unused_folders(table)), len(after.unused_folders(table))) == (
        1,
        3,
    )


def test_update_starts_from_latest_commit(warehouse):
    for commit_index in range(30):
        with warehouse.update() as update:
            assert update.notes.get("last", -1) == commit_index - 1
            update.notes["last"] = commit_index


def test_unused_folders_and_superseded_commits_are_safe_to_delete(warehouse, sent):
    for sender in "abc":
        warehouse.replace(LOG, sent(sender, 1))
    folders = warehouse.snapshot().unused_folders(LOG)
    commits = warehouse.superseded_commits()
    assert (len(folders), len(commits)) == (2, 2)
    for folder, commit in zip(folders, commits, strict=True):
        shutil.rmtree(folder)
        Path(commit).unlink()
    with warehouse.update() as update:
        update.append(LOG, sent("d", 1))
    assert stored(warehouse) == {("c", 1), ("d", 1)}


def test_lookup_by_sender_skips_most_rows(spark, warehouse):
    log = spark.range(200_000).selectExpr(
        "id AS tx_rowid",
        "id % 48 AS step",
        "'TRANSFER' AS type",
        "concat('C', id % 9973) AS nameorig",
    )
    with warehouse.update() as update:
        stages.store_transactions(update, log)
    lookup = warehouse.read(tables.TRANSACTIONS).filter("nameorig = 'C4711'")
    assert len(lookup.collect()) == 20
    scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 10_000


def test_queue_bloom_filter_excludes_absent_subject(spark, warehouse):
    cases = [
        {"subject_entity_id": f"C{rank * 2}", "day_start_step": 0, "day_rank": rank}
        for rank in range(200)
    ]
    warehouse.replace(tables.QUEUE, create_df(spark, cases, schemas.QUEUE))
    (folder,) = warehouse.snapshot().paths(tables.QUEUE)
    probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'subject_entity_id', ?)"
    excluded = [
        duckdb.execute(probe_sql, [f"{folder}/*.parquet", subject]).fetchone()[0]
        for subject in ("C20", "C21")
    ]
    assert excluded == [False, True]


def test_day_partitions_are_plain_parquet(warehouse, sent):
    warehouse.replace(LOG, sent("a", 1, 30))
    (folder,) = warehouse.snapshot().paths(LOG, {24})
    assert Path(folder).name == "day=24"
    assert pq.read_table(folder)["step"].to_pylist() == [30]


def test_discarding_spools_deletes_only_files_created_in_its_scope(spark):
    existing_df = scratch.spool(spark.range(3)).rows
    with scratch.discarding_spools(spark):
        files = scratch.spool(spark.range(3)).rows.inputFiles()
    assert files and not any(Folder(spark, file).exists() for file in files)
    assert existing_df.count() == 3
