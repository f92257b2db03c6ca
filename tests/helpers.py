"""Helpers to build small test inputs and collect results for comparison. All accounts and amounts are synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgersift import schemas, scratch
from ledgersift.functions.money import nullify_non_finite, cast_money_to_double
from ledgersift.queries import catalog

INPUT_SCHEMAS = {
    "tx_log": schemas.TRANSACTIONS,
    "tx_feed": schemas.FEED,
    "tx_corrections": schemas.CORRECTIONS,
    "tx_csv_lines": schemas.EXPORT_LINES,
    "case_requests": schemas.CASE_REQUESTS,
    "rule_settings": schemas.RULE_SETTINGS,
}


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def tx(
    step,
    sender,
    receiver="M",
    amount=100.0,
    balance=1e9,
    kind="TRANSFER",
    **extra_fields,
):
    """Return a transaction row. The defaults trigger no signal."""
    accounts = {"nameorig": sender, "namedest": receiver}
    return {
        "step": step,
        "type": kind,
        "amount": amount,
        "oldbalanceorg": balance,
        **accounts,
        **extra_fields,
    }


def add_row_ids(rows):
    return [{"tx_rowid": row_id, **row} for row_id, row in enumerate(rows, 1)]


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return nullify_non_finite(spark.createDataFrame(create_arrow_table(rows, schema)))


def create_log_df(spark, rows):
    """Create a transaction log DataFrame. Missing row IDs default to the row's 1-based position."""
    return create_df(spark, add_row_ids(rows), schemas.TRANSACTIONS)


def append_parquet_file(ledger_dir, table, rows):
    """Append one Parquet file to a table in a ledger directory."""
    table_dir = Path(ledger_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, INPUT_SCHEMAS[table]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_ledger(folder, **tables):
    """Write a ledger directory with two files per table. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        for offset in range(2):
            append_parquet_file(folder, table, tables.get(table, [])[offset::2])
    return str(folder)


def collect_row_counts(df, *columns):
    """Collect a DataFrame into a ``Counter`` of row tuples, with exact money totals cast to floats."""
    return _to_row_counts(cast_money_to_double(df.select(*columns or "*")).toArrow())


def collect_unique_rows(df, *columns):
    """Like ``collect_row_counts``, but assert that there are no duplicate rows and return a set."""
    row_counts = collect_row_counts(df, *columns)
    assert set(row_counts.values()) <= {
        1
    }, f"repeated rows: {row_counts.most_common(3)}"
    return set(row_counts)


def run_reference_sql(query_name, ledger_dir):
    """Run a query's reference SQL in DuckDB on a ledger directory and return its column names and row counts."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = Path(ledger_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = conn.sql(catalog.get_sql(query_name)).to_arrow_table()
    return result.column_names, _to_row_counts(result)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def saved_plans():
    """Yield a list that captures the physical plan of every intermediate result materialized in the block."""
    plans, original_observe = [], scratch.observe

    def record_plan(rows, **metrics):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_observe(rows, **metrics)

    with mock.patch.object(scratch, "observe", record_plan):
        yield plans


@contextmanager
def configured(spark, conf):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_commit_failure(warehouse, commits_before=0, just_after=False):
    """Let ``commits_before`` commits succeed, then raise ``Stopped`` once, instead of or just after the next one."""
    original_publish = warehouse.folder.publish_text
    countdown = iter(range(commits_before, -1, -1))

    def publish_with_failure(name, text):
        should_fail = next(countdown, None) == 0
        if just_after or not should_fail:
            original_publish(name, text)
        if should_fail:
            raise Stopped

    warehouse.folder.publish_text = publish_with_failure


@contextmanager
def started_ahead(request, work):
    """Submit ``work`` to a thread pool with the parameters of each selected test that uses the requesting fixture.

    On tiny tables, single-threaded query planning dominates, so running jobs concurrently is much faster.
    Yields the futures keyed by test node ID.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {test.nodeid: pool.submit(work, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def _to_row_counts(table):
    return Counter(map(_normalize_value, table.to_pylist()))


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
