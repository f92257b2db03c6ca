"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgersift.sources.files import Folder

_spools_to_discard: ContextVar[list[str]] = ContextVar("spools_to_discard")
_spool_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class MaterializedResult(NamedTuple):
    """A materialized DataFrame with the row count and metrics observed during the write."""

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Falls back to a temporary directory only in local mode, where shared storage is not needed.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgersift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize ``rows`` as a reliable checkpoint, computing ``metrics`` in the same pass."""
    get_shared_folder(rows.sparkSession)
    observed_df, observation = observe(rows, **metrics)
    return _build_materialized_result(observed_df.checkpoint(), observation)


def spool(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize ``rows`` as Parquet, computing ``metrics`` in the same pass.

    Prefer this to ``checkpoint`` for wide results, which benefit from column pruning, and for the state of
    iterative self-joins, where the planner can then use the actual size instead of compounding its estimates.
    """
    spark = rows.sparkSession
    shared_folder = Folder(spark, get_shared_folder(spark))
    spool_name = shared_folder.new_entry("spool-")
    _spools_to_discard.get([]).append(spool_name)
    observed_df, observation = observe(rows, **metrics)
    observed_df.write.option("parquet.enable.dictionary", False).parquet(
        shared_folder.path(spool_name)
    )
    spooled_df = spark.read.schema(rows.schema).parquet(shared_folder.path(spool_name))
    _spool_names[spooled_df] = spool_name
    return _build_materialized_result(spooled_df, observation)


def spool_bucketed(
    rows: DataFrame, key: str, num_buckets: int, sort_columns: Sequence[str]
) -> DataFrame:
    """Bucket rows already partitioned by ``key`` on disk, so joins and aggregations on it avoid a shuffle.

    Bucketing requires a table. Its catalog entry is dropped immediately; the returned DataFrame still reads its files.
    """
    spark = rows.sparkSession
    shared_folder = Folder(spark, get_shared_folder(spark))
    table_name = shared_folder.new_entry("spool_")
    _spools_to_discard.get([]).append(table_name)
    writer = rows.write.bucketBy(num_buckets, key).sortBy(*sort_columns)
    writer.saveAsTable(
        table_name, "parquet", path=shared_folder.path(table_name), compression="zstd"
    )
    spooled_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return spooled_df


def collect_metrics(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Compute the row count and ``metrics`` of already materialized rows in one scan, without writing any data."""
    observed_df, observation = observe(rows, **metrics)
    observed_df.write.format("noop").mode("append").save()
    return _build_materialized_result(rows, observation)


def advance_state(
    state: DataFrame, next_state: DataFrame, **metrics: Column
) -> MaterializedResult:
    """Spool the next iteration's state, then delete the spool backing ``state``, which must not be read again."""
    result = spool(next_state, **metrics)
    if spool_name := _spool_names.pop(state, None):
        Folder(state.sparkSession, get_shared_folder(state.sparkSession)).remove(
            spool_name
        )
    return result


@contextmanager
def discarding_spools(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the spools created in the block, so long-running applications do not fill scratch storage."""
    spool_names: list[str] = []
    token = _spools_to_discard.set(spool_names)
    try:
        yield
    finally:
        _spools_to_discard.reset(token)
        for spool_name in spool_names:
            Folder(spark, get_shared_folder(spark)).remove(spool_name)


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports ``row_count`` and ``metrics`` on the returned DataFrame's next action."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, count("*").alias("row_count"), *aliased_metrics),
        observation,
    )


def _build_materialized_result(
    rows: DataFrame, observation: Observation
) -> MaterializedResult:
    metrics = observation.get
    return MaterializedResult(rows, metrics.pop("row_count"), metrics)
