"""Helpers for running NumPy code in Spark tasks on size-bounded chunks of texts."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ledgersift
from ledgersift import scratch
from ledgersift.llm.columns import sanitize_text, expand_struct
from ledgersift.sources.files import Folder

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20

# Keep batches small: the JVM and Python hold several copies of each, while only one chunk is processed at a time.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def map_text_chunks(
    df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by calling ``func(texts, *extra_cols)`` on each chunk's Arrow arrays.

    Only the text and ``extra_cols`` are serialized to Python, and nothing is shuffled.
    """
    prepare_tasks(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch.field(0), chunk_bytes):
                yield to_record_batch(
                    func(*batch[chunk_slice].flatten()), schema
                ).to_struct_array()

    return expand_struct(
        df, arrow_udf(process_batches, ddl)(struct(sanitize_text(), *extra_cols))
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields columns keyed by name and this package is shipped to executors."""
    prepare_tasks(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in func(batches)),
        ddl,
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group whole texts into chunks of at most ``chunk_bytes``, excluding each chunk's last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return [
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Translate a list of Spark columns such as ``"doc_id long, text string"``."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to the types in ``schema``."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to executors, and cap the Arrow batch size unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package with ``addPyFile`` once per application, so executors don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(ledgersift.__file__).parent
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, scratch.new_scratch_path(spark, "code"))
        folder.publish_bytes("ledgersift-tasks.zip", buffer.getvalue())
        sc.addPyFile(folder.path("ledgersift-tasks.zip"))
        _shipped_app_ids.add(sc.applicationId)
