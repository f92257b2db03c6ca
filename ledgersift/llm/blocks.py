"""Partitioned lookup structures of any size, built on executors and shared through the scratch directory."""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgersift import scratch
from ledgersift.llm.tasks import prepare_tasks
from ledgersift.llm.token_shards import write_file
from ledgersift.sources.files import Folder


def write_blocks(
    df: DataFrame, n_blocks: int, build_fn: Callable[[pa.Table], Any]
) -> list[str]:
    """Hash-partition distinct rows into blocks and pickle the result of ``build_fn`` for each non-empty block.

    Only the block URIs are collected to the driver.
    """
    spark = df.sparkSession
    prepare_tasks(spark)
    base_uri = Folder(spark, scratch.new_scratch_path(spark, "blocks")).uri()

    def write_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        uri = f"{base_uri}/{key[0].as_py()}"
        write_file(
            uri,
            np.frombuffer(
                pickle.dumps(build_fn(block), pickle.HIGHEST_PROTOCOL), np.uint8
            ),
        )
        return pa.table({"uri": [uri]})

    bucketed_df = df.withColumn(
        "_block", pmod(xxhash64(*df.columns), lit(max(n_blocks, 1)))
    )
    return sorted(
        row.uri
        for row in bucketed_df.groupBy("_block")
        .applyInArrow(write_block, "uri string")
        .collect()
    )


@functools.lru_cache(maxsize=1)
def read_block(uri: str) -> Any:
    """Load a block written by ``write_blocks``. Each process caches only the most recently read block."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as source:
        return pickle.loads(source.read())
