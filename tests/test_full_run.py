"""Tests for interrupting, resuming and rerunning the pipeline from CSV exports to the enriched queue."""

import pytest

from ledgersift import RuleSettings
from ledgersift.operators import queue
from ledgersift.plans import full_run, stages
from ledgersift.plans.investigation import Investigation, TypedCase
from ledgersift.sources import tables
from tests.helpers import Stopped, collect_unique_rows, inject_commit_failure

HEADER = "step,type,amount,nameOrig,oldbalanceOrg\n"
TABLES_IN_STAGE_ORDER = [
    tables.TRANSACTIONS,
    tables.VELOCITY_ALERTS,
    tables.SIGNALS,
    tables.CASES,
    tables.QUEUE,
    tables.ENRICHED_QUEUE,
]


@pytest.fixture
def exports(tmp_path):
    """Return a directory with a synthetic export whose last line is deliberately malformed."""
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        HEADER + "1,TRANSFER,10,A,0\n" * 6 + "2,CASH_OUT,250000,B,0\n2,DEBIT,ten,B,0\n"
    )
    return export_dir


def get_revisions(warehouse):
    return [warehouse.snapshot().revision(table) for table in TABLES_IN_STAGE_ORDER]


def test_resumed_run_skips_completed_stages(warehouse, exports):
    for stage_index in range(len(TABLES_IN_STAGE_ORDER)):
        before = get_revisions(warehouse)
        inject_commit_failure(warehouse, just_after=True)
        with pytest.raises(Stopped):
            full_run.run_from_exports(warehouse, str(exports))
        assert [
            i
            for i, revision in enumerate(get_revisions(warehouse))
            if revision != before[i]
        ] == [stage_index]

    before = get_revisions(warehouse)
    assert full_run.run_from_exports(warehouse, str(exports)) == {
        "tx_rows": 7,
        "rejected_lines": 1,
        "velocity_alerts": 1,
        "signals": 7,
        "cases": 2,
        "queued_cases": 2,
        "queue_days": 1,
        "enriched_cases": 2,
        "duplicate_case_days": 0,
    }
    assert get_revisions(warehouse) == before
    assert collect_unique_rows(
        warehouse.read(tables.ENRICHED_QUEUE), "subject_entity_id", "day_rank"
    ) == {("B", 1), ("A", 2)}


def test_rerun_recomputes_stages_affected_by_changed_settings_or_input(
    warehouse, exports
):
    full_run.run_from_exports(warehouse, str(exports))
    before = get_revisions(warehouse)
    assert (
        full_run.run_from_exports(warehouse, str(exports), RuleSettings(top_k=1))[
            "enriched_cases"
        ]
        == 1
    )
    assert get_revisions(warehouse)[:4] == before[:4]
    assert full_run.read_last_settings(warehouse) == RuleSettings(top_k=1)

    (exports / "a.csv").write_text(HEADER + "100,TRANSFER,300000,Z,0\n")
    inject_commit_failure(warehouse)
    with pytest.raises(Stopped):
        full_run.run_from_exports(warehouse, str(exports))
    assert warehouse.read(tables.TRANSACTIONS).count() == 7

    full_run.run_from_exports(warehouse, str(exports))
    row_counts = [
        warehouse.read(table).count()
        for table in [tables.REJECTED_LINES, *TABLES_IN_STAGE_ORDER]
    ]
    assert row_counts == [0, 1, 0, 1, 1, 1, 1]
    assert collect_unique_rows(
        warehouse.read(tables.ENRICHED_QUEUE), *queue.CASE_KEY
    ) == {("Z", 96)}


def test_duplicate_cases_and_missing_signals_are_reported(warehouse, exports, caplog):
    full_run.run_from_exports(warehouse, str(exports))
    with pytest.raises(
        stages.DuplicateCaseError, match="2 cases"
    ), warehouse.update() as update:
        update.append(tables.QUEUE, update.read(tables.QUEUE))
        stages.store_enriched_queue(update)
    assert warehouse.read(tables.ENRICHED_QUEUE).count() == 2

    warehouse.replace(
        tables.SIGNALS, warehouse.read(tables.SIGNALS).filter("subject_entity_id = 'A'")
    )
    assert Investigation(warehouse, TypedCase("B", "0")).evidence().isEmpty()
    assert "no signals" in caplog.text
