"""Incremental updates must match a full recompute without rewriting unaffected day partitions."""

import shutil

import pytest

from ledgersift import RuleSettings, Warehouse, schemas
from ledgersift.operators.balance import balance_cases, balance_signals
from ledgersift.operators.queue import daily_queue, enrich_queue
from ledgersift.operators.velocity import velocity_alerts
from ledgersift.plans import full_run, maintenance, stages
from ledgersift.settings import DEFAULT_SETTINGS
from ledgersift.sources import tables
from ledgersift.sources.inputs import (
    read_corrections,
    read_feed,
    read_transaction_log,
    stream_feed,
)
from ledgersift.streaming.cases import enriched_queue_job
from ledgersift.streaming.runner import run_available_now
from tests.helpers import (
    Stopped,
    run_reference_sql,
    create_df,
    append_parquet_file,
    create_log_df,
    collect_row_counts,
    collect_unique_rows,
    inject_commit_failure,
    tx,
)

CROSS_MIDNIGHT_SETTINGS = RuleSettings(
    velocity_window=7, velocity_min_tx=2, day_steps=36, top_k=5
)


def upsert(change_id, tx_rowid, row):
    return {
        "change_id": change_id,
        "tx_rowid": tx_rowid,
        "change_kind": "upsert",
        **row,
    }


def delete(change_id, tx_rowid):
    return {"change_id": change_id, "tx_rowid": tx_rowid, "change_kind": "delete"}


def store_log(warehouse, log_df):
    with warehouse.update() as update:
        stages.store_transactions(update, log_df)


def merge(warehouse, *changes):
    return maintenance.merge_corrections(
        warehouse, create_df(warehouse.spark, changes, schemas.CORRECTIONS)
    )


def assert_matches_full_recompute(warehouse, settings):
    log_df = warehouse.read(tables.TRANSACTIONS)
    signals_df = balance_signals(log_df, settings)
    cases_df = balance_cases(signals_df, settings)
    expected_by_table = {
        tables.VELOCITY_ALERTS: velocity_alerts(log_df, settings),
        tables.SIGNALS: signals_df,
        tables.CASES: cases_df,
        tables.QUEUE: daily_queue(cases_df, settings),
        tables.ENRICHED_QUEUE: enrich_queue(
            daily_queue(cases_df, settings), signals_df, settings
        ),
    }
    for table, expected_df in expected_by_table.items():
        assert collect_row_counts(warehouse.read(table)) == collect_row_counts(
            expected_df
        ), table.name


@pytest.fixture(
    scope="module",
    params=[DEFAULT_SETTINGS, CROSS_MIDNIGHT_SETTINGS],
    ids=["defaults", "across midnight"],
)
def finished_run(request, spark, awkward_ledger, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("run")))
    store_log(warehouse, read_transaction_log(spark, awkward_ledger))
    full_run.run_rules(warehouse, request.param)
    return warehouse.folder.root


@pytest.fixture
def settings(finished_run, warehouse):
    """Copy a finished run into the test's warehouse and return that run's settings."""
    shutil.copytree(finished_run, warehouse.folder.root)
    return full_run.read_last_settings(warehouse)


def test_late_rows_refresh_affected_days_idempotently(
    spark, warehouse, settings, awkward_ledger
):
    late_df = read_feed(spark, awkward_ledger).filter(
        "step BETWEEN 60 AND 71 OR step BETWEEN -20 AND -1 OR step IS NULL"
    )
    before = warehouse.snapshot()
    added_count = maintenance.add_transactions(warehouse, late_df, settings)["added"]
    existing_ids = collect_unique_rows(before.read(tables.TRANSACTIONS), "tx_rowid")
    assert collect_unique_rows(
        warehouse.read(tables.TRANSACTIONS), "tx_rowid"
    ) == existing_ids | set(collect_row_counts(late_df, "tx_rowid"))
    assert (
        added_count
        == len(set(collect_row_counts(late_df, "tx_rowid")) - existing_ids)
        > 0
    )
    assert set(before.paths(tables.TRANSACTIONS)) < set(
        warehouse.snapshot().paths(tables.TRANSACTIONS)
    )
    assert_matches_full_recompute(warehouse, settings)

    refreshed_revision = warehouse.snapshot().revision(tables.ENRICHED_QUEUE)
    assert maintenance.add_transactions(warehouse, late_df, settings)["added"] == 0
    assert warehouse.snapshot().revision(tables.ENRICHED_QUEUE) == refreshed_revision


def test_corrections_propagate_to_rule_tables(spark, warehouse, settings):
    row_to_update, row_to_delete = (
        warehouse.read(tables.SIGNALS).filter("step = 47").orderBy("tx_rowid").take(2)
    )
    changes = [
        upsert(1, row_to_update.tx_rowid, tx(-3, "C1", amount=9e6, balance=0.0)),
        delete(2, row_to_delete.tx_rowid),
    ]
    maintenance.merge_corrections(
        warehouse, create_df(spark, changes, schemas.CORRECTIONS), settings
    )
    assert_matches_full_recompute(warehouse, settings)


def test_refresh_skips_unaffected_partitions_and_recovers_from_commit_failure(
    spark, warehouse
):
    store_log(
        warehouse,
        create_log_df(
            spark, [tx(step, "A", amount=3e5, balance=0.0) for step in (50, 100)]
        ),
    )
    full_run.run_rules(warehouse)
    before = warehouse.snapshot()
    late_df = create_log_df(
        spark, [tx(101, "B", amount=4e5, balance=0.0, tx_rowid=9)] * 2
    )
    inject_commit_failure(warehouse)
    with pytest.raises(Stopped):
        maintenance.add_transactions(warehouse, late_df)
    assert maintenance.add_transactions(warehouse, late_df) == {
        "added": 1,
        "refreshed_days": 1,
    }
    assert collect_unique_rows(
        maintenance.read_refreshed_queue(warehouse),
        "subject_entity_id",
        "day_rank",
        "day_refreshed",
    ) == {
        ("A", 1, False),
        ("B", 1, True),
        ("A", 2, True),
    }
    for table in (tables.SIGNALS, tables.CASES, tables.QUEUE, tables.ENRICHED_QUEUE):
        assert warehouse.snapshot().paths(table, {48}) == before.paths(table, {48})


def test_row_already_in_streaming_queue_is_not_double_counted(
    spark, warehouse, tmp_path
):
    store_log(warehouse, create_log_df(spark, [tx(1, "A", amount=3e5, balance=0.0)]))
    full_run.run_rules(warehouse)
    append_parquet_file(
        tmp_path,
        "tx_feed",
        [tx(2, "A", amount=1e5, balance=0.0, tx_rowid=2, arrival_step=2)],
    )
    run_available_now(enriched_queue_job(stream_feed(spark, str(tmp_path)), warehouse))
    assert (
        maintenance.add_transactions(warehouse, read_feed(spark, str(tmp_path)))[
            "added"
        ]
        == 1
    )
    assert collect_unique_rows(
        warehouse.read(tables.ENRICHED_QUEUE), "signal_count", "total_amount"
    ) == {(2, 4e5)}


def test_merge_counts_changes_and_rewrites_only_affected_partitions(spark, warehouse):
    store_log(
        warehouse,
        create_log_df(spark, [tx(1, "kept"), tx(30, "restated"), tx(31, "deleted")]),
    )
    unaffected_paths = warehouse.snapshot().paths(tables.TRANSACTIONS, {0})
    changes = [
        upsert(1, 2, tx(60, "moved")),
        delete(5, 3),
        upsert(3, 4, tx(None, "missed")),
        delete(4, 99),
    ]
    assert merge(warehouse, *changes, delete(6, None)) == {
        "added": 1,
        "replaced": 1,
        "deleted": 1,
    }
    assert warehouse.snapshot().paths(tables.TRANSACTIONS, {0}) == unaffected_paths

    stale_upsert = upsert(2, 3, tx(31, "back from the dead"))
    assert merge(warehouse, *changes, stale_upsert, delete(6, None)) == {
        "added": 0,
        "replaced": 0,
        "deleted": 0,
    }
    assert collect_unique_rows(
        warehouse.read(tables.TRANSACTIONS), "tx_rowid", "nameorig", "last_change_id"
    ) == {
        (1, "kept", None),
        (2, "moved", 1),
        (4, "missed", 3),
    }
    assert collect_unique_rows(warehouse.read(tables.INVALID_CHANGES), "change_id") == {
        (6,)
    }


def test_merge_handles_out_of_order_corrections(spark, warehouse, awkward_ledger):
    store_log(warehouse, read_transaction_log(spark, awkward_ledger))
    for batch_filter in (
        "change_id >= 200",
        "change_id BETWEEN 90 AND 210",
        "change_id < 100",
    ):
        maintenance.merge_corrections(
            warehouse, read_corrections(spark, awkward_ledger).filter(batch_filter)
        )
    columns, expected = run_reference_sql("merge_tx_corrections", awkward_ledger)
    assert collect_row_counts(warehouse.read(tables.TRANSACTIONS), *columns) == expected
