"""CSV ingestion queries. The data directory archives exports line by line, so loads restore the CSV files first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift import schemas, scratch
from ledgersift.operators import ingest
from ledgersift.plans import full_run, stages
from ledgersift.queries import query, stored
from ledgersift.sources import tables
from ledgersift.sources.exports import restore_exports
from ledgersift.sources.inputs import read_export_archive
from ledgersift.sources.warehouse import Warehouse


@query
def load_tx_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all exports into typed transactions, with row IDs ordered by file name and line."""
    with Warehouse.in_scratch(spark).update() as update:
        stages.load_exports(
            update, restore_exports_to_scratch(spark, data_dir), allow_empty=True
        )
    return update.read(tables.TRANSACTIONS).select(schemas.TRANSACTIONS.names)


@query
def full_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the CSV exports and return the enriched queue."""
    warehouse = Warehouse.in_scratch(spark)
    full_run.run_from_exports(
        warehouse, restore_exports_to_scratch(spark, data_dir), allow_empty=True
    )
    return warehouse.read(tables.ENRICHED_QUEUE)


@query
def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that ingestion quarantines, each with its rejection reason."""
    return stored(
        tables.REJECTED_LINES,
        ingest.get_rejected_archive_lines(read_export_archive(spark, data_dir)),
    )


@query
def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's missing and extra header columns and the ingestion outcome of its lines."""
    return ingest.audit_archive(read_export_archive(spark, data_dir))


def restore_exports_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a new scratch directory and return its path."""
    export_dir = scratch.new_scratch_path(spark, "exports")
    restore_exports(read_export_archive(spark, data_dir), export_dir)
    return export_dir
