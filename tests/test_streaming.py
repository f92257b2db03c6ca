"""Tests for streaming jobs with multiple batches, out-of-order and duplicate rows, and failures around commits."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from ledgersift import Warehouse
from ledgersift.plans import stages
from ledgersift.queries.triage import compute_queue_from_log
from ledgersift.sources import tables
from ledgersift.sources.exports import stream_exports
from ledgersift.sources.inputs import (
    read_transaction_log,
    stream_corrections,
    stream_feed,
)
from ledgersift.streaming import cases, intake, patterns, runner, windows
from tests import awkward
from tests.helpers import (
    run_reference_sql,
    append_parquet_file,
    collect_row_counts,
    collect_unique_rows,
    started_ahead,
    inject_commit_failure,
    tx,
    write_ledger,
)

INPUT_TABLES = awkward.tables()


def make_feed_job_factory(job):
    return lambda warehouse, ledger: job(
        stream_feed(warehouse.spark, ledger), warehouse
    )


def novelty(warehouse, ledger):
    history = read_transaction_log(warehouse.spark, ledger)
    return patterns.counterparty_novelty_job(
        stream_feed(warehouse.spark, ledger), warehouse, history=history
    )


def watch(warehouse, ledger):
    if not warehouse.snapshot().has(tables.QUEUE):
        warehouse.replace(tables.QUEUE, compute_queue_from_log(warehouse.spark, ledger))
    return patterns.queued_subject_watch_job(
        stream_feed(warehouse.spark, ledger), warehouse
    )


def corrected(warehouse, ledger):
    if not warehouse.snapshot().has(tables.CASES):
        with warehouse.update() as update:
            stages.store_signals(update, read_transaction_log(warehouse.spark, ledger))
            stages.store_cases(update)
    return cases.corrected_cases_job(
        stream_corrections(warehouse.spark, ledger), warehouse
    )


JOBS = {
    "stream_corrected_cases": (corrected, tables.CASES),
    "stream_enriched_queue": (
        make_feed_job_factory(cases.enriched_queue_job),
        tables.ENRICHED_QUEUE,
    ),
    "stream_outgoing_bursts": (
        make_feed_job_factory(patterns.outgoing_bursts_job),
        tables.LIVE_BURSTS,
    ),
    "stream_velocity_alerts": (
        make_feed_job_factory(windows.velocity_alerts_job),
        tables.LIVE_VELOCITY_ALERTS,
    ),
    "stream_balance_cases": (
        make_feed_job_factory(windows.balance_cases_job),
        tables.LIVE_CASES,
    ),
    "stream_transfer_cash_out": (
        make_feed_job_factory(patterns.transfer_cash_out_job),
        tables.LIVE_CASH_OUTS,
    ),
    "stream_case_open_time": (
        make_feed_job_factory(cases.case_notices_job),
        tables.CASE_NOTICES,
    ),
    "stream_feed_health": (
        make_feed_job_factory(intake.feed_health_job),
        tables.FEED_HEALTH,
    ),
    "stream_balance_signals": (
        make_feed_job_factory(cases.balance_signals_job),
        tables.LIVE_SIGNALS,
    ),
    "stream_counterparty_novelty": (novelty, tables.LIVE_NOVELTY_SIGNALS),
    "stream_queued_subject_watch": (watch, tables.WATCH_MATCHES),
}


def count_shuffled_rows(spark, job):
    """Run the job's main query on all available input and return the total shuffle records written by its stages."""
    query = job[0].trigger(availableNow=True).start()
    query.awaitTermination()
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    spark_jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stage_ids = {stage for spark_job in spark_jobs for stage in spark_job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stage_ids
    )


def run_with_commit_failure(warehouse, job, after_commit):
    inject_commit_failure(warehouse, just_after=after_commit)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        runner.run_available_now(job[:1])
    runner.run_available_now(job)


@pytest.fixture(scope="module")
def stages_of_replay(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def replay_job(name):
        build_job, table = JOBS[name]
        source = "tx_corrections" if build_job is corrected else "tx_feed"
        ledger = write_ledger(root / name / "ledger", tx_log=INPUT_TABLES["tx_log"])
        rows = INPUT_TABLES[source]
        actual_and_expected = []
        for batch_index, batch in enumerate(
            [rows[0::3], rows[1::3], rows[2::3] + rows[0:90:3]]
        ):
            append_parquet_file(ledger, source, batch)
            warehouse = Warehouse(spark, str(root / name / "warehouse"))
            if batch_index:
                run_with_commit_failure(
                    warehouse,
                    build_job(warehouse, ledger),
                    after_commit=batch_index == 1,
                )
            else:
                runner.run_available_now(build_job(warehouse, ledger))
            actual_and_expected.append(
                (
                    collect_row_counts(warehouse.read(table)),
                    run_reference_sql(name, ledger)[1],
                )
            )
        return actual_and_expected

    with started_ahead(request, replay_job) as futures:
        yield futures


def test_feed_is_deduplicated_before_shuffle(spark, warehouse, tmp_path):
    rows = [tx(1, "A", tx_rowid=row_id, arrival_step=1) for row_id in range(6)]
    append_parquet_file(tmp_path, "tx_feed", rows + rows[:1] * 25_000)
    assert (
        count_shuffled_rows(
            spark,
            windows.velocity_alerts_job(stream_feed(spark, str(tmp_path)), warehouse),
        )
        < 100
    )
    assert collect_unique_rows(warehouse.read(tables.LIVE_VELOCITY_ALERTS)) == {
        ("A", 0, 11, 6)
    }


@pytest.fixture(scope="module")
def costs_of_a_small_batch(request, spark, tmp_path_factory):
    """Measure the rows shuffled by a 10-row batch for existing accounts, after 300 and 3,000 rows of history."""

    def make_payments(first_id, accounts):
        legs = [
            (account, tx_type)
            for account in accounts
            for tx_type in ("TRANSFER", "CASH_OUT")
        ]
        return [
            tx(
                30,
                f"C{account}",
                f"C{account}",
                300_000.0,
                0.0,
                tx_type,
                tx_rowid=row_id,
                arrival_step=30,
            )
            for row_id, (account, tx_type) in enumerate(legs, first_id)
        ]

    def measure_shuffle(name):
        ledger = write_ledger(folders[name] / "ledger")
        shuffled_row_counts = []
        job = JOBS[name][0](Warehouse(spark, str(folders[name] / "warehouse")), ledger)
        for first_id, history_accounts in ((0, range(150)), (10_000, range(150, 1500))):
            append_parquet_file(
                ledger, "tx_feed", make_payments(first_id, history_accounts)
            )
            runner.run_available_now(job[:1])
            append_parquet_file(
                ledger, "tx_feed", make_payments(first_id + 5000, range(5))
            )
            shuffled_row_counts.append(count_shuffled_rows(spark, job))
        return shuffled_row_counts

    folders = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with started_ahead(request, measure_shuffle) as futures:
        yield futures


@pytest.mark.parametrize(
    "name",
    [
        "stream_enriched_queue",
        "stream_outgoing_bursts",
        "stream_balance_cases",
        "stream_transfer_cash_out",
        "stream_case_open_time",
        "stream_counterparty_novelty",
    ],
)
def test_small_batch_shuffle_size_does_not_scale_with_history(
    request, costs_of_a_small_batch, name
):
    short_history_cost, long_history_cost = costs_of_a_small_batch[
        request.node.nodeid
    ].result()
    assert 0 < long_history_cost < 1.5 * short_history_cost


def test_multipart_export_is_fully_ingested_at_minimum_batch_size(
    spark, warehouse, tmp_path
):
    export = tmp_path / "landing" / "file_name=a [1].csv"
    export.mkdir(parents=True)
    (export / "part-0").write_text("step,amount\n1,5\n2,6\n")
    (export / "part-1").write_text("3,7\n4,8\n")
    runner.run_available_now(
        intake.csv_ingest_job(
            stream_exports(spark, str(export.parent), batch_bytes=1), warehouse
        )
    )
    landed = collect_unique_rows(
        warehouse.read(tables.LANDED_TRANSACTIONS), "file_name", "step", "amount"
    )
    assert landed == {("a [1].csv", step, step + 4) for step in range(1, 5)}


def test_late_row_merges_only_adjacent_bursts(spark, warehouse, tmp_path):
    def process_batch(*steps):
        append_parquet_file(
            tmp_path,
            "tx_feed",
            [
                tx(step, "A", f"M{step % 5}", tx_rowid=step, arrival_step=step)
                for step in steps
            ],
        )
        runner.run_available_now(
            patterns.outgoing_bursts_job(stream_feed(spark, str(tmp_path)), warehouse)
        )
        return collect_unique_rows(
            warehouse.read(tables.LIVE_BURSTS),
            "first_step",
            "last_step",
            "out_tx_count",
            "receivers",
        )

    distant_burst = (200, 205, 6, 5)
    assert process_batch(*range(0, 100, 2), *range(102, 112, 2), *range(200, 206)) == {
        (0, 98, 50, 5),
        distant_burst,
    }
    assert process_batch(112) == {(0, 98, 50, 5), (102, 112, 6, 5), distant_burst}
    assert process_batch(100) == {(0, 112, 57, 5), distant_burst}


def test_exports_are_ingested_exactly_once_regardless_of_file_age(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "landing"
    folder.mkdir()
    job = intake.csv_ingest_job(stream_exports(spark, str(folder)), warehouse)
    # Synthetic data; the last line is intentionally malformed.
    (folder / "z.csv").write_text("step,amount\n1,5\n1,5\n1,five\n")
    run_with_commit_failure(warehouse, job, after_commit=True)
    (folder / "a.csv").write_text("amount,step\n7,2\n")
    os.utime(folder / "a.csv", (1e9, 1e9))
    run_with_commit_failure(warehouse, job, after_commit=False)

    landed = collect_row_counts(
        warehouse.read(tables.LANDED_TRANSACTIONS), "file_name", "step", "amount"
    )
    assert landed == Counter([("z.csv", 1, 5), ("z.csv", 1, 5), ("a.csv", 2, 7)])
    assert collect_unique_rows(warehouse.read(tables.LANDED_REJECTED_LINES)) == {
        ("z.csv", 4, "BAD_NUMBER", "amount", "1,five")
    }


def test_run_at_interval_stops_all_its_queries_on_first_failure(
    spark, warehouse, tmp_path
):
    append_parquet_file(tmp_path, "tx_feed", [tx(1, "A", tx_rowid=1, arrival_step=1)])
    job = windows.velocity_alerts_job(stream_feed(spark, str(tmp_path)), warehouse)
    active_ids_before = {query.id for query in spark.streams.active}
    inject_commit_failure(warehouse, commits_before=1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        runner.run_at_interval(job, "1 second")
    assert {query.id for query in spark.streams.active} <= active_ids_before


def test_many_small_batches_are_compacted(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_DAY", 2)
    for row_id in range(3):
        append_parquet_file(
            tmp_path,
            "tx_feed",
            [tx(1, "A", balance=0.0, tx_rowid=row_id, arrival_step=1)],
        )
    runner.run_available_now(
        cases.balance_signals_job(
            stream_feed(spark, str(tmp_path), batch_bytes=1), warehouse
        )
    )
    snapshot = warehouse.snapshot()
    assert (
        len(snapshot.paths(tables.LIVE_SIGNALS)),
        len(snapshot.unused_folders(tables.LIVE_SIGNALS)),
    ) == (1, 3)
    assert collect_unique_rows(snapshot.read(tables.LIVE_SIGNALS), "tx_rowid") == {
        (0,),
        (1,),
        (2,),
    }
