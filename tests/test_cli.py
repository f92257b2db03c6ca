"""End-to-end tests of operator workflows through the CLI."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgersift import cli
from ledgersift.plans.extras import MODEL_NAMES
from tests.helpers import run_reference_sql, append_parquet_file, tx

# Synthetic accounts and payments.
EXPORT = """step,type,amount,nameOrig,oldbalanceOrg,nameDest
30,TRANSFER,900000.10,Cé,0,M1
31,CASH_OUT,20,Cé,5000,M2
32,TRANSFER,300000,C2,0,M1
"""


@pytest.fixture
def ledgersift(spark, capsys, tmp_path):
    def run(*arguments, status=0):
        warehouse_args = (
            [] if arguments[0] == "query" else ["--warehouse", tmp_path / "warehouse"]
        )
        assert (
            cli.main(
                [str(argument) for argument in [*arguments, *warehouse_args]], spark
            )
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status == 2 else captured.out

    return run


def test_end_to_end_workflow_from_exports_to_investigation(ledgersift, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT, "utf-8")
    counts = json.loads(
        ledgersift("run", "--exports", tmp_path / "export.csv", "--top-k", 1)
    )
    assert (counts["tx_rows"], counts["cases"], counts["enriched_cases"]) == (3, 2, 1)
    assert "1000901000.10" in ledgersift("report")

    _, evidence, context = (
        ledgersift("investigate", " Cé", 24)
        .replace("Context", "Evidence")
        .split("Evidence")
    )
    assert (re.findall(r"M\d", evidence), re.findall(r"M\d", context)) == (
        ["M1"],
        ["M1", "M2"],
    )
    assert ledgersift("investigate", "C2", 24, status=1).startswith("NOT_QUEUED")

    (dossier_path,) = Path(ledgersift("dossiers").strip()).glob("*.json")
    dossier = json.loads(dossier_path.read_text("utf-8"))
    assert (dossier["subject_entity_id"], dossier["evidence"][0]["drain_ratio"]) == (
        "Cé",
        None,
    )

    append_parquet_file(
        tmp_path,
        "tx_feed",
        [tx(40, "C3", amount=5e6, balance=0.0, tx_rowid=10, arrival_step=41)],
    )
    assert json.loads(ledgersift("add", tmp_path / "tx_feed.parquet"))["added"] == 1
    queue = ledgersift("show", "enriched_queue", "--days", 24)
    assert ("C3" in queue, "Cé" in queue) == (True, False)

    append_parquet_file(
        tmp_path,
        "tx_corrections",
        [{"change_id": 1, "tx_rowid": 10, "change_kind": "delete"}],
    )
    merge_counts = json.loads(
        ledgersift("merge", tmp_path / "tx_corrections.parquet", "--keep-versions")
    )
    assert (merge_counts["deleted"], merge_counts["recorded_changes"]) == (1, 1)
    assert "original" in ledgersift("show", "transaction_versions")
    assert json.loads(ledgersift("stage", "queue", "--top-k", 9))["queued_cases"] == 2
    assert json.loads(ledgersift("archive")) == {"archived": 0}
    assert (
        json.loads(ledgersift("publish", "--published", tmp_path / "out"))[
            "queue_balance_anomaly"
        ]
        == 2
    )
    assert pq.read_table(tmp_path / "out" / "transactions").num_rows == 3
    assert "daily_queue" in ledgersift("tidy")


def test_stream_processes_available_data_and_stops(ledgersift, tmp_path):
    append_parquet_file(tmp_path, "tx_feed", [tx(1, "A", tx_rowid=1, arrival_step=77)])
    ledgersift("stream", "health", tmp_path / "tx_feed.parquet")
    ledgersift("show", "feed_health", "--output", tmp_path / "out")
    assert pq.read_table(tmp_path / "out")["max_delay"].to_pylist() == [76]


def test_queries_stages_and_models_run_on_the_stored_log(
    ledgersift, small_ledger, tmp_path
):
    ledgersift("run", "--log", f"{small_ledger}/tx_log.parquet", "--load-only")
    breakdown = ledgersift("query", "signal_breakdown", tmp_path / "warehouse")
    assert "DRAINS_BALANCE" in breakdown
    assert breakdown == ledgersift("query", "signal_breakdown", small_ledger)
    assert json.loads(ledgersift("stage", "master")) == {
        "master_queue": len(run_reference_sql("master_queue", small_ledger)[1])
    }
    roc_auc = json.loads(ledgersift("train", "--until", 360))["areas_under_roc"]
    assert roc_auc["fraud_score"] > roc_auc["is_signal"]
    for model, column in zip(
        MODEL_NAMES,
        ["fraud_score", "model_rank", "outlier_score", "peer_group"],
        strict=True,
    ):
        ledgersift("score", model, "--since", 600, "--output", tmp_path / model)
        scores = pq.read_table(tmp_path / model)[column]
        assert scores.null_count == 0
        assert len(scores.unique()) > 1


def test_invalid_input_prints_error_without_stack_trace(ledgersift, tmp_path):
    assert "does not exist" in ledgersift(
        "run", "--exports", tmp_path / "nowhere", status=2
    )
    assert "no table 'balance_cases'" in ledgersift("stage", "queue", status=2)
    assert "top_k must be" in ledgersift("run", "--top-k", 0, status=2)
