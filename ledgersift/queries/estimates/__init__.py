"""Approximate aggregations for metrics where a single-pass estimate is preferable to an exact count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import sketches
from ledgersift.queries import query, stored
from ledgersift.queries.triage import compute_signals_from_log
from ledgersift.sources import tables
from ledgersift.sources.inputs import read_transaction_log


@query
def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct receivers and senders per account."""
    return sketches.approx_distinct_counterparties(
        read_transaction_log(spark, data_dir)
    )


@query
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of outgoing amounts and drain ratios for threshold tuning."""
    return sketches.approx_amount_quantiles(read_transaction_log(spark, data_dir))


@query
def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that send or receive at least 0.1% of all transactions."""
    return sketches.approx_heavy_accounts(read_transaction_log(spark, data_dir))


@query
def approx_rolling_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct counts of flagged accounts from stored daily sketches."""
    daily_sketches = sketches.flagged_account_sketches(
        compute_signals_from_log(spark, data_dir)
    )
    return sketches.rolling_flagged_accounts(
        stored(tables.FLAGGED_ACCOUNT_SKETCHES, daily_sketches)
    )
