"""Readers for the Parquet tables in a ledger directory. Non-finite numbers are converted to null on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift import schemas
from ledgersift.functions.money import nullify_non_finite
from ledgersift.sources import tables
from ledgersift.sources.files import Folder, build_file_stream_reader
from ledgersift.sources.warehouse import Warehouse


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, converting NaN and infinities to null."""
    return nullify_non_finite(spark.read.schema(schema).parquet(path))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files, with the same null handling as ``read_parquet``."""
    if Folder(spark, path).is_file():
        # The file stream source accepts only directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return nullify_non_finite(
        build_file_stream_reader(spark, batch_bytes).schema(schema).parquet(path)
    )


def read_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction log, using the transactions table if ``data_dir`` is a warehouse that has one."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    if snapshot.has(tables.TRANSACTIONS):
        return snapshot.read(tables.TRANSACTIONS).select(schemas.TRANSACTIONS.names)
    return read_parquet(spark, f"{data_dir}/tx_log.parquet", schemas.TRANSACTIONS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all live feed records received so far, including duplicate deliveries."""
    return read_parquet(spark, f"{data_dir}/tx_feed.parquet", schemas.FEED)


def stream_feed(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the live feed as a stream."""
    return stream_parquet(
        spark, f"{data_dir}/tx_feed.parquet", schemas.FEED, batch_bytes
    )


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upserts and deletes issued for the transaction log."""
    return read_parquet(
        spark, f"{data_dir}/tx_corrections.parquet", schemas.CORRECTIONS
    )


def stream_corrections(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the corrections as a stream."""
    return stream_parquet(
        spark, f"{data_dir}/tx_corrections.parquet", schemas.CORRECTIONS, batch_bytes
    )


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw CSV exports, which has one row per line."""
    return read_parquet(spark, f"{data_dir}/tx_csv_lines.parquet", schemas.EXPORT_LINES)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw case lookup requests entered by investigators."""
    return read_parquet(
        spark, f"{data_dir}/case_requests.parquet", schemas.CASE_REQUESTS
    )


def read_rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rule parameter sets used for backtesting."""
    return read_parquet(
        spark, f"{data_dir}/rule_settings.parquet", schemas.RULE_SETTINGS
    )
