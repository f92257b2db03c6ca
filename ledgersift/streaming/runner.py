"""The exactly-once sink shared by all streaming jobs, and runners for available-now and processing-time triggers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgersift import scratch
from ledgersift.plans.edits import append_new_rows
from ledgersift.sources.warehouse import Table, Update, Warehouse

Job = list[DataStreamWriter]

MAX_FOLDERS_PER_DAY = 24
# How long files replaced by a stream are retained, so that in-flight readers can finish.
REPLACED_RETENTION_SECONDS = 6 * 3600

_POLL_SECONDS = 1


def create_warehouse_writer(
    rows: DataFrame,
    warehouse: Warehouse,
    kept: Sequence[Table],
    apply_batch: Callable[[Update, DataFrame], Any],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch exactly once to the target tables in ``kept``.

    The stream is named after the first table. The batch ID is committed atomically with the batch's changes, so
    when Spark replays a batch after a restart, the ID shows whether the first attempt committed. Day partitions
    that many batches have appended to are compacted.
    """
    stream_name = kept[0].name
    batch_id_key = f"stream:{stream_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.discarding_spools(warehouse.spark), warehouse.update() as update:
            last_committed_id = update.notes.get(batch_id_key, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"The checkpoint of stream '{stream_name}' is older than its tables."
                )
            if batch_id == last_committed_id:
                # Spark commits a batch's state only if the batch is fully evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            apply_batch(update, batch_df)
            for table in kept:
                update.compact(table, MAX_FOLDERS_PER_DAY)
            update.notes[batch_id_key] = batch_id
        warehouse.free_replaced(REPLACED_RETENTION_SECONDS)

    with warehouse.update() as initial_update:
        initial_update.create(*kept)
    checkpoint_path = warehouse.folder.path(f"_streams/{stream_name}")
    return (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def create_dedup_append_writer(
    rows: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Return a writer that appends transactions to a table, deduplicating redeliveries however late they arrive."""
    return create_warehouse_writer(
        rows,
        warehouse,
        [table],
        lambda update, batch_df: append_new_rows(update, table, batch_df),
    )


def run_available_now(job: Job) -> None:
    """Process all input that has arrived since the job last ran, then stop."""
    with _running_queries(job, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


def run_at_interval(job: Job, interval: str) -> None:
    """Process new input every ``interval``, such as "5 minutes", until one of the job's queries ends or fails."""
    with _running_queries(job, processingTime=interval) as queries:
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            continue


@contextmanager
def _running_queries(job: Job, **trigger: Any) -> Iterator[list[StreamingQuery]]:
    queries: list[StreamingQuery] = []
    try:
        for writer in job:
            queries.append(writer.trigger(**trigger).start())
        yield queries
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
