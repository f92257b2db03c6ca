"""Tests for publishing, archiving and the audit trail: reruns, failure recovery and file cleanup."""

import json
import shutil
from pathlib import Path
from unittest import mock

import pyarrow.dataset as ds
import pytest

from ledgersift import Warehouse, schemas, scratch
from ledgersift.operators import investigate
from ledgersift.plans import full_run, maintenance, retention, stages
from ledgersift.plans.investigation import Investigation, TypedCase, export_dossiers
from ledgersift.sources import tables
from ledgersift.sources.files import Folder
from ledgersift.sources.inputs import read_corrections, read_transaction_log
from ledgersift.sources.published import PublishedTables
from tests.helpers import (
    Stopped,
    run_reference_sql,
    create_log_df,
    collect_row_counts,
    collect_unique_rows,
    inject_commit_failure,
    tx,
)

TWO_CASE_TRANSACTIONS = [
    tx(1, "early", amount=3e5, balance=0.0),
    tx(2, "early", amount=5.0),
    tx(3, "early", kind="PAYMENT"),
    tx(30, "early"),
    tx(50, "late", amount=3e5, balance=0.0),
    tx(None, "undated"),
]


def load_and_run_rules(warehouse, rows):
    with warehouse.update() as update:
        stages.store_transactions(update, create_log_df(warehouse.spark, rows))
    full_run.run_rules(warehouse)


def count_rows_on_disk(folder):
    return ds.dataset(list(Path(folder).rglob("part-*.parquet"))).count_rows()


def test_rerun_overwrites_published_output(spark, warehouse, tmp_path):
    target = PublishedTables(spark, str(tmp_path / "out"))
    for rows in (TWO_CASE_TRANSACTIONS, TWO_CASE_TRANSACTIONS[4:]):
        load_and_run_rules(warehouse, rows)
        retention.publish_results(warehouse, target)
        folders = export_dossiers(warehouse, target)
    assert folders == [f"{tmp_path}/out/case_dossiers/day=48"]
    lines = [
        line
        for file in (tmp_path / "out").rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line)["subject_entity_id"] for line in lines] == ["late"]
    assert count_rows_on_disk(tmp_path / "out") == 2 + 4
    assert (
        ds.dataset(tmp_path / "out" / "alerts_velocity_out").schema.names
        == schemas.VELOCITY_ALERTS.names
    )


def test_publish_aborts_on_failure_and_preserves_other_writers_files(spark, tmp_path):
    df = stages.to_stored_schema(create_log_df(spark, TWO_CASE_TRANSACTIONS))
    target = PublishedTables(spark, str(tmp_path))
    target.publish([(tables.TRANSACTIONS, df)])
    with pytest.raises(ValueError, match="holds"):
        target.publish(
            [
                (tables.TRANSACTIONS, df.limit(1)),
                (tables.ARCHIVE, df.withColumn("step", df.type)),
            ]
        )
    assert count_rows_on_disk(tmp_path) == 6

    (tmp_path / "transactions" / "day=0" / "mine.txt").write_text(
        "left here by somebody"
    )
    target.publish([(tables.TRANSACTIONS, df.limit(2))])
    PublishedTables(spark, str(tmp_path)).publish([(tables.TRANSACTIONS, df.limit(1))])
    assert (
        count_rows_on_disk(tmp_path / "transactions"),
        count_rows_on_disk(tmp_path / "_earlier"),
    ) == (1, 8)
    assert list(tmp_path.rglob("mine.txt"))
    assert not Folder(spark, str(tmp_path)).remove("_earlier")


def test_incremental_archiving_moves_each_row_once_despite_commit_failure(warehouse):
    load_and_run_rules(warehouse, TWO_CASE_TRANSACTIONS)
    context_before = collect_row_counts(
        Investigation(warehouse, TypedCase("early", "0")).context()
    )
    assert retention.archive_aged(warehouse, 4) == {"archived": 1}
    assert count_rows_on_disk(warehouse.folder.path("transactions")) == 5
    inject_commit_failure(warehouse)
    with pytest.raises(Stopped):
        retention.archive_aged(warehouse, 48)
    assert [retention.archive_aged(warehouse, 48)["archived"] for _ in range(2)] == [
        1,
        0,
    ]
    expected_states = ["HELD", "HELD", "ARCHIVED", "ARCHIVED", "CURRENT", "CURRENT"]
    assert collect_unique_rows(
        retention.read_retention_states(warehouse, 48), "tx_rowid", "retention_state"
    ) == set(enumerate(expected_states, 1))
    assert (
        collect_row_counts(Investigation(warehouse, TypedCase("early", "0")).context())
        == context_before
    )
    assert (
        maintenance.add_transactions(
            warehouse, create_log_df(warehouse.spark, TWO_CASE_TRANSACTIONS)
        )["added"]
        == 0
    )


def test_context_scans_only_the_requested_day_partition(warehouse):
    load_and_run_rules(warehouse, TWO_CASE_TRANSACTIONS)
    with mock.patch.object(
        investigate, "case_context", wraps=investigate.case_context
    ) as case_context_spy:
        assert collect_unique_rows(
            Investigation(warehouse, TypedCase("late", "48")).context(), "tx_rowid"
        ) == {(5,)}
    _, transactions, _ = case_context_spy.call_args.args
    assert {Path(file).parent.name for file in transactions.inputFiles()} == {"day=48"}


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    spark, warehouse, tmp_path
):
    warehouse.replace(
        tables.ARCHIVE,
        stages.to_stored_schema(create_log_df(spark, TWO_CASE_TRANSACTIONS)),
    )
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(warehouse.folder.root, tmp_path / "inherited"))
    )
    with warehouse_copy.update() as update:
        update.replace(tables.ARCHIVE, update.read(tables.ARCHIVE), days={24})
    warehouse_copy.free_replaced()
    (unused_folder,) = warehouse_copy.snapshot().unused_folders(tables.ARCHIVE)
    assert (Path(unused_folder).name, count_rows_on_disk(unused_folder)) == (
        "day=24",
        1,
    )


def test_concurrent_writer_fails_with_clear_error(spark, warehouse):
    conflicting_draft = Path(
        warehouse.folder.path("_drafts/_commits-000000000001.json-rival")
    )
    conflicting_draft.parent.mkdir(parents=True)
    conflicting_draft.touch()
    with pytest.raises(
        FileExistsError, match="another application"
    ), warehouse.update() as update:
        update.notes["writer"] = "second"
    assert warehouse.snapshot().notes == {}


def test_advance_state_deletes_previous_state_files(spark):
    initial_state = scratch.spool(spark.range(3)).rows
    files = initial_state.inputFiles()
    assert (
        scratch.advance_state(
            initial_state, initial_state.filter("id > 0")
        ).rows.count()
        == 2
    )
    assert not any(Folder(spark, file).exists() for file in files)


def test_audit_trail_is_independent_of_batch_order(spark, warehouse, awkward_ledger):
    corrections = read_corrections(spark, awkward_ledger)
    log = read_transaction_log(spark, awkward_ledger)
    batches = [
        corrections.filter(f"change_id % 2 = {remainder}") for remainder in (1, 0, 1)
    ]
    recorded_counts = [
        retention.record_versions(warehouse, batch, log)["recorded_changes"]
        for batch in batches
    ]
    assert [count > 0 for count in recorded_counts] == [True, True, False]
    assert (
        collect_row_counts(warehouse.read(tables.VERSIONS))
        == run_reference_sql("tx_version_history", awkward_ledger)[1]
    )
