"""Writes a corpus as binary token shards that are already in training order.

Documents are concatenated in id order, each followed by an end token, and the resulting stream is split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, and shard ``k`` stores the ``k``-th range
of slots at a fixed stride. A trainer reads the files sequentially and can resume at any slot with one seek.

Texts are encoded once and never shuffled; tokens are shuffled once, in compressed form.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from ledgersift import scratch
from ledgersift.llm.columns import sanitize_text
from ledgersift.llm.tasks import Columns, map_batches, iter_text_chunks
from ledgersift.llm.token_shards import LAYOUT_FILE, ShardLayout, write_file
from ledgersift.llm.tokenization import ENCODING_CHUNK_BYTES, Tokenizer
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.ranking import with_exclusive_prefix_sum
from ledgersift.sources.files import Folder

END_TOKEN = "</s>"

# To keep rows small, end a run after any document that crosses a multiple of this token count.
_RUN_TOKENS = 1 << 17


class WrittenShards(NamedTuple):
    """The layout of the written shards and a manifest with one row per file."""

    layout: ShardLayout
    manifest: DataFrame


def write_training_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: int = 0,
    sequence_tokens: int = 4096,
    shard_sequences: int = 4096,
) -> WrittenShards:
    """Write the shards, then the layout file, to a new or empty ``folder`` accessible to all executors.

    A null or empty text produces only an end token, null ids sort first, and the stream's last sequence is padded
    with end tokens. All rows are written, including duplicates. If ids are unique, the output is independent of
    input order and partitioning. An empty input produces a layout with no shards.

    The manifest has ``shard``, ``file``, ``n_bytes``, ``sha256`` and ``sequences``, which lists each sequence in file
    order with its ``slot``, ``sequence`` (index in the stream), ``n_tokens`` and XXH64 ``checksum``.
    """
    if min(sequence_tokens, shard_sequences) < 1:
        raise ValueError(
            "A sequence needs at least one token, and a shard at least one sequence."
        )
    target = Folder(documents.sparkSession, folder)
    if target.children(""):
        raise FileExistsError(
            f"{folder} is not empty; shards are never written over other files."
        )
    dtype = "<u2" if tokenizer.vocabulary_size <= 1 << 16 else "<u4"

    with scratch.discarding_spools(documents.sparkSession):
        runs = scratch.spool(
            _encode_runs(documents, tokenizer, dtype), n_tokens=F.sum("n_tokens")
        )
        n_tokens = runs.metrics["n_tokens"] or 0
        end_id = tokenizer.control_ids[END_TOKEN]
        layout = ShardLayout(
            n_tokens, sequence_tokens, shard_sequences, dtype, end_id, key
        )
        run_offsets = with_exclusive_prefix_sum(
            runs.rows.drop("tokens"), ["first_id", "digest", "run"], "n_tokens", "start"
        )
        runs_with_offsets = lookup_join(
            runs.rows.select("run", "tokens"),
            run_offsets.select("run", "start"),
            ["run"],
        )
        fragments = map_batches(
            runs_with_offsets,
            functools.partial(_split_into_fragments, layout),
            "shard int, slot long, sequence long, at int, tokens binary",
        )
        # Slots are dense, so the ranges are known without the sampling pass of repartitionByRange.
        fragments_by_shard = fragments.repartitionById(max(layout.n_shards, 1), "shard")
        manifest = map_batches(
            fragments_by_shard,
            functools.partial(_write_shard, layout, target.uri()),
            "shard long, file string, n_bytes long, sha256 string, "
            "sequences array<struct<slot: long, sequence: long, n_tokens: long, checksum: string>>",
        )
        materialized_manifest = scratch.checkpoint(manifest).rows
    target.publish_text(LAYOUT_FILE, layout.to_json())
    return WrittenShards(layout, materialized_manifest)


def _fragment_compressor() -> zstandard.ZstdCompressor:
    """Create a compressor with a shorter minimum match: most repeats span two tokens, below the fast levels' default."""
    parameters = zstandard.ZstdCompressionParameters.from_level(1, min_match=4)
    return zstandard.ZstdCompressor(compression_params=parameters)


def _encode_runs(documents: DataFrame, tokenizer: Tokenizer, dtype: str) -> DataFrame:
    """Encode each run of documents with consecutive ids as one row.

    Runs cover contiguous id ranges, so sorting them by first id orders all documents. A corpus already stored
    in id order produces few runs to sort.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end_id = tokenizer.control_ids[END_TOKEN]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        compressor = zstandard.ZstdCompressor()
        for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            encoded = broadcast_tokenizer.value.encode(chunk["text"])
            offsets = encoded.offsets.to_numpy()
            stream = np.insert(
                encoded.values.to_numpy().astype(dtype), offsets[1:], end_id
            )
            doc_offsets = offsets[:-1] + np.arange(len(chunk))
            has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            is_consecutive = (
                (np.diff(chunk["doc_id"].fill_null(0).to_numpy()) == 1)
                & has_id[1:]
                & has_id[:-1]
            )
            run_starts = np.flatnonzero(
                np.append(
                    True, ~is_consecutive | (np.diff(doc_offsets // _RUN_TOKENS) > 0)
                )
            )
            runs = np.split(stream, doc_offsets[run_starts[1:]])
            yield {
                "first_id": chunk["doc_id"].take(run_starts),
                "n_tokens": [len(run) for run in runs],
                "tokens": [compressor.compress(run) for run in runs],
            }

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    runs = map_batches(texts, encode, "first_id long, n_tokens long, tokens binary")
    return runs.withColumns(
        {"digest": xxhash64("tokens"), "run": monotonically_increasing_id()}
    )


def _split_into_fragments(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split runs at sequence boundaries and assign each fragment to its sequence's slot."""
    compressor = _fragment_compressor()
    decompressor = zstandard.ZstdDecompressor()
    sequence_length = layout.sequence_tokens
    for batch in batches:
        positions, fragments = [], []
        for start, compressed in zip(batch["start"].to_pylist(), batch["tokens"]):
            tokens = np.frombuffer(
                decompressor.decompress(compressed.as_buffer()), layout.dtype
            )
            boundaries = range(
                sequence_length - start % sequence_length, len(tokens), sequence_length
            )
            positions += [start + boundary for boundary in (0, *boundaries)]
            fragments += map(compressor.compress, np.split(tokens, boundaries))
        sequence_ids, offsets = np.divmod(
            np.array(positions, np.int64), sequence_length
        )
        slots = layout.slots_of(sequence_ids)
        shards = slots // layout.shard_sequences
        yield {
            "shard": shards,
            "slot": slots,
            "sequence": sequence_ids,
            "at": offsets,
            "tokens": fragments,
        }


def _write_shard(
    layout: ShardLayout, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assemble one shard from fragments arriving in any order, write its file, and yield its manifest row."""
    decompressor = zstandard.ZstdDecompressor()
    shard = None
    content = np.full(
        (layout.shard_sequences, layout.sequence_tokens), layout.end_id, layout.dtype
    )
    sequence_ids = [0] * len(content)
    token_counts = [0] * len(content)
    for batch in batches:
        for fragment in batch.to_pylist():
            shard, row = divmod(fragment["slot"], layout.shard_sequences)
            tokens = np.frombuffer(
                decompressor.decompress(fragment["tokens"]), layout.dtype
            )
            content[row, fragment["at"] : fragment["at"] + len(tokens)] = tokens
            sequence_ids[row] = fragment["sequence"]
            token_counts[row] += len(tokens)
    if shard is None:
        return
    slots = layout.slots_in(shard)
    content = content[: len(slots)]
    write_file(f"{folder}/{layout.file_name(shard)}", content)
    yield {
        "shard": [shard],
        "file": [layout.file_name(shard)],
        "n_bytes": [content.nbytes],
        "sha256": [hashlib.sha256(content).hexdigest()],
        "sequences": [
            list(
                zip(
                    slots,
                    sequence_ids,
                    token_counts,
                    map(xxhash.xxh64_hexdigest, content),
                )
            )
        ],
    }
