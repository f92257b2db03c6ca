"""Compare catalog queries with their reference SQL on sample, edge-case and empty ledgers."""

import pytest

from ledgersift.operators.joins import BROADCAST_LIMIT_CONF
from ledgersift.queries import catalog
from tests import awkward
from tests.helpers import (
    run_reference_sql,
    collect_row_counts,
    started_ahead,
    write_ledger,
)

QUERIES = catalog.get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not catalog.has_sql(name)]
RUN_UNATTENDED = [
    "incremental_queue_refresh",
    "stream_enriched_queue",
    "stream_balance_cases",
    "stream_case_open_time",
    "stream_outgoing_bursts",
    "stream_transfer_cash_out",
    "stream_queued_subject_watch",
]


@pytest.fixture(scope="module")
def ledgers(small_ledger, awkward_ledger, empty_ledger, tmp_path_factory):
    extreme_ledger = write_ledger(
        tmp_path_factory.mktemp("absurd"), **awkward.tables_with_extreme_values()
    )
    return {
        "sample": small_ledger,
        "awkward": awkward_ledger,
        "empty": empty_ledger,
        "absurd": extreme_ledger,
    }


@pytest.fixture(scope="module")
def query_results(request, spark, ledgers):
    """Yield query futures. Broadcasts are disabled for the sample ledger to cover the joins used for large tables."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set(BROADCAST_LIMIT_CONF, "-1")
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name, ledger):
        result_df = QUERIES[name](
            no_broadcast_session if ledger == "sample" else spark, ledgers[ledger]
        )
        return result_df.columns, collect_row_counts(result_df)

    with started_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("ledger", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, query_results, ledgers, name, ledger):
    columns, rows = query_results[request.node.nodeid].result()
    expected_columns, expected = run_reference_sql(name, ledgers[ledger])
    assert columns == expected_columns
    assert {"surplus": list(rows - expected), "missing": list(expected - rows)} == {
        "surplus": [],
        "missing": [],
    }


@pytest.mark.parametrize("ledger", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_input(
    request, query_results, name, ledger
):
    _, rows = query_results[request.node.nodeid].result()
    assert not rows


@pytest.mark.parametrize("ledger", ["absurd"])
@pytest.mark.parametrize("name", RUN_UNATTENDED)
def test_extreme_steps_and_amounts_do_not_fail_the_job(
    request, query_results, name, ledger
):
    _, rows = query_results[request.node.nodeid].result()
    assert rows


def test_every_reference_query_returns_rows_for_edge_case_ledger(awkward_ledger):
    assert [
        name
        for name in QUERIES_WITH_SQL
        if not run_reference_sql(name, awkward_ledger)[1]
    ] == []
