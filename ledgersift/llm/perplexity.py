"""Quality filtering by perplexity under a byte n-gram model trained on a reference corpus.

The model table can be arbitrarily large and is never collected or broadcast. Documents are hash-partitioned into
blocks. Each block emits its distinct n-grams, fetches the matching model rows with a join on the n-gram, and is scored
against those rows (following Brants et al., EMNLP 2007). Texts are therefore shuffled once, in compressed form, and
even the most frequent n-gram adds only one row per block to the join.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    percentile,
    pmod,
    when,
    xxhash64,
)

from ledgersift import scratch
from ledgersift.llm import kneser_ney
from ledgersift.llm.chunks import lengths_to_offsets, concat_ranges
from ledgersift.llm.columns import sanitize_text
from ledgersift.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_batches,
    to_record_batch,
    iter_text_chunks,
    map_text_chunks,
)
from ledgersift.operators.joins import lookup_join

# Start and end sentinels. These bytes never occur in valid UTF-8.
BEGIN, END = b"\xfe", b"\xff"

_CHUNK_BYTES = 2 << 20
_SCORES_SCHEMA = "doc_id long, lang string, n_bytes long, bits_per_byte double"


class ByteModel(NamedTuple):
    """A byte n-gram language model. See ``kneser_ney`` for the table format."""

    table: DataFrame
    order: int


def train_model(reference_docs: DataFrame, order: int = 5) -> ByteModel:
    """Train a Kneser-Ney model on all n-grams in ``reference_docs``. An empty corpus gives a uniform distribution."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            counts = pa.array(
                _grams(chunk["text"].cast(pa.large_binary()).to_pylist(), order)
            ).value_counts()
            yield {"gram": counts.field("values"), "count": counts.field("counts")}

    partials = map_batches(
        reference_docs.select(sanitize_text().alias("text")),
        count_ngrams,
        "gram long, count long",
    )
    highest_order_counts = partials.groupBy("gram").agg(F.sum("count").alias("count"))
    return ByteModel(
        kneser_ney.estimate(
            kneser_ney.compute_adjusted_counts(highest_order_counts, order)
        ),
        order,
    )


def score_documents(
    documents: DataFrame, model: ByteModel, block_bytes: int = 64 << 20
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_bytes``, ``bits_per_byte`` and ``perplexity`` for each document's full text.

    The end-of-text marker is scored like any other byte, so null and empty texts also get a perplexity.
    ``bits_per_byte`` is rounded to four decimal places.
    """
    corpus_bytes = documents.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        -(-corpus_bytes // block_bytes),
        min(parallelism, -(-corpus_bytes // _CHUNK_BYTES)),
    )
    block_id = (
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block")
    )
    bucketed = documents.select(
        block_id, col("doc_id").cast("long"), col("lang").cast("string"), "text"
    )
    blocks = (
        map_text_chunks(bucketed, _compress_texts, "packed binary")
        .drop("text")
        .repartitionById(n_blocks, "block")
    )

    lookup_keys = map_batches(
        blocks,
        functools.partial(_get_required_model_keys, model.order),
        "block int, gram long",
    )
    model_rows = lookup_keys.join(model.table.hint("merge"), "gram").repartitionById(
        n_blocks, "block"
    )
    order = model.order
    schema = ddl_to_arrow_schema(_SCORES_SCHEMA)

    def score_cogroup(block_docs: pa.Table, block_model: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                _score_block(block_docs, kneser_ney.PartialModel(block_model), order),
                schema,
            )
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(model_rows.groupBy("block"))
        .applyInArrow(score_cogroup, _SCORES_SCHEMA)
    )
    return scores.withColumn("perplexity", F.pow(lit(2), "bits_per_byte"))


def apply_perplexity_thresholds(
    scores: DataFrame, keep_quantile: float = 0.9
) -> DataFrame:
    """Add a per-language ``threshold``, a tercile ``bucket`` (``head``, ``middle`` or ``tail``) and a ``kept`` flag.

    The threshold is the exact perplexity quantile over all documents in the language; null languages form their own
    group. Documents at or below the threshold are kept, including all ties. Spark counts distinct values before the
    shuffle, and rounding ``bits_per_byte`` bounds their cardinality.
    """
    scores = scratch.spool(
        scores.select("doc_id", "lang", "n_bytes", "bits_per_byte", "perplexity")
    ).rows
    quantiles = scores.groupBy("lang").agg(
        percentile("perplexity", [1 / 3, 2 / 3, keep_quantile]).alias("cuts")
    )
    within_head, within_middle, within_threshold = (
        col("perplexity") <= col("cuts")[i] for i in range(3)
    )
    return lookup_join(scores, quantiles, ["lang"], match_nulls=True).select(
        *scores.columns,
        col("cuts")[2].alias("threshold"),
        when(within_head, "head")
        .when(within_middle, "middle")
        .otherwise("tail")
        .alias("bucket"),
        within_threshold.alias("kept"),
    )


def _grams(texts: list[bytes], order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte and each end-of-text marker."""
    padding = BEGIN * (order - 1)
    symbols = np.frombuffer(
        b"".join([padding + text + END for text in texts]), np.uint8
    )
    starts = lengths_to_offsets([len(text) + order for text in texts])[:-1]
    return np.delete(
        kneser_ney.pack_ngrams(symbols, order),
        concat_ranges(starts, np.full(len(texts), order - 1)),
    )


def _compress_texts(texts: pa.Array) -> Columns:
    return {
        "packed": list(
            map(
                zstandard.ZstdCompressor(level=1).compress,
                texts.cast(pa.large_binary()).to_pylist(),
            )
        )
    }


def _decompress_texts(compressed: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    decompressor = zstandard.ZstdDecompressor()
    texts = []
    buffered_bytes = 0
    for value in compressed:
        texts.append(decompressor.decompress(value.as_py()))
        buffered_bytes += len(texts[-1]) + 1
        if buffered_bytes >= _CHUNK_BYTES:
            yield texts
            texts, buffered_bytes = [], 0
    if texts:
        yield texts


def _get_required_model_keys(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the model keys needed to score a block. Assumes one block per partition."""
    block_id, ngrams = 0, pa.array([], pa.int64())
    for batch in batches:
        block_id = batch["block"][0].as_py()
        batch_ngrams = [
            pa.array(_grams(texts, order)).unique()
            for texts in _decompress_texts(batch["packed"])
        ]
        ngrams = pa.chunked_array([ngrams, *batch_ngrams]).unique()
    model_keys = kneser_ney.get_backoff_keys(ngrams.to_numpy(), order)
    yield {"block": np.full(len(model_keys), block_id), "gram": model_keys}


def _score_block(
    block_docs: pa.Table, model: kneser_ney.PartialModel, order: int
) -> Columns:
    byte_counts, bits_per_byte = [], []
    for texts in _decompress_texts(block_docs["packed"]):
        n_symbols = np.array([len(text) + 1 for text in texts])
        surprisal = -np.log2(model.probabilities(_grams(texts, order), order))
        byte_counts += (n_symbols - 1).tolist()
        bits_per_byte += (
            (np.add.reduceat(surprisal, lengths_to_offsets(n_symbols)[:-1]) / n_symbols)
            .round(4)
            .tolist()
        )
    passthrough_columns = {
        name: block_docs[name].combine_chunks() for name in ("doc_id", "lang")
    }
    return passthrough_columns | {
        "n_bytes": byte_counts,
        "bits_per_byte": bits_per_byte,
    }
