"""Detect benchmark passages in training documents to prevent test set contamination.

Each task builds an FM-index per shard of its documents and queries it with the benchmark's word windows.
Documents are never shuffled. Words are compared exactly, through a vocabulary rather than by hash.
"""

from __future__ import annotations

from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    lit,
    octet_length,
    sort_array,
)

from ledgersift import scratch
from ledgersift.llm.blocks import read_block, write_blocks
from ledgersift.llm.chunks import (
    WORD_BYTE_TABLE,
    TextChunk,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    replace_spans,
    find_runs,
)
from ledgersift.llm.columns import temp_column_name, sanitize_text
from ledgersift.llm.fm_index import END, FMIndex
from ledgersift.llm.tasks import Columns, map_text_chunks

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, removal_spans {_SPANS_TYPE}, clean_text string"

# Encodes both document boundaries and out-of-vocabulary words, since no benchmark window can contain either.
_SEPARATOR_SYMBOL = END + 1
_FIRST_WORD_SYMBOL = _SEPARATOR_SYMBOL + 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag every document word covered by a match with a window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The added columns are
    ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted as strings), ``removal_spans`` (merged spans of matched
    words, as word and code point offsets, ends exclusive) and ``clean_text`` (the text with those spans removed).

    Items without words match nothing. An item with a null id flags words but is omitted from ``item_ids``. Tasks
    write the benchmark to the shared directory in blocks of about ``block_bytes``, and the documents are searched
    once per block.
    """
    previous_ids_col = temp_column_name("items")
    initial_columns = {
        "removal_spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    result = documents.withColumns(initial_columns)
    for block_index, block in enumerate(
        _write_window_blocks(benchmark, window_words, block_bytes)
    ):
        result = map_text_chunks(
            (
                scratch.checkpoint(result).rows if block_index else result
            ).withColumnRenamed("item_ids", previous_ids_col),
            lambda texts, spans, block=block: _search_shard(
                texts, spans, read_block(block)
            ),
            _FINDINGS_SCHEMA,
            col("removal_spans"),
            chunk_bytes=shard_bytes,
        )
        result = result.withColumn(
            "item_ids", sort_array(array_union(previous_ids_col, "item_ids"))
        ).drop(previous_ids_col)
    return result.withColumn("clean_text", coalesce("clean_text", "text"))


def _write_window_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> list[str]:
    """Write the windows of the deduplicated items in blocks. An empty placeholder item guarantees at least one block."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    )
    placeholder = benchmark.sparkSession.sql("SELECT CAST(NULL AS string), ''")
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    spooled = scratch.spool(
        items.union(placeholder).distinct(), n_bytes=F.sum(item_bytes)
    )
    return write_blocks(
        spooled.rows,
        -(-spooled.metrics["n_bytes"] // block_bytes),
        lambda rows: _BenchmarkWindows.of(rows, window_words),
    )


class _ChunkWords(NamedTuple):
    """The lower-cased words of a chunk, their byte ranges, and the index of each text's first word."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, chunk: TextChunk) -> _ChunkWords:
        normalized = chunk.symbols.tobytes().translate(WORD_BYTE_TABLE)
        starts, ends = find_runs(np.frombuffer(normalized, np.uint8) != ord(" "))
        values = to_binary_array(
            np.frombuffer(normalized.translate(None, b" "), np.uint8),
            lengths_to_offsets(ends - starts),
        )
        return cls(values, starts, ends, np.searchsorted(starts, chunk.bounds))


class _BenchmarkWindows(NamedTuple):
    """Distinct benchmark windows as rows of symbols. Window ``i`` occurs in ``items[bounds[i] : bounds[i + 1]]``."""

    vocabulary: pa.Array
    phrases: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = _ChunkWords.of(TextChunk.of_bytes(items["text"].combine_chunks()))
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.firsts)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        last_words = concat_ranges(words.firsts[1:] - window_counts, window_counts)
        first_words = words.firsts[item_indices]
        symbols = encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL
        columns = [
            np.where(
                last_words - offset >= first_words,
                symbols.take(last_words - offset, mode="clip"),
                END,
            )
            for offset in reversed(range(window_words))
        ]
        phrases, window_indices = np.unique(
            np.column_stack(columns), axis=0, return_inverse=True
        )
        bounds = lengths_to_offsets(np.bincount(window_indices, minlength=len(phrases)))
        return cls(
            encoded.dictionary,
            phrases,
            bounds,
            item_indices[np.argsort(window_indices)],
            items["item_id"].to_pylist(),
        )

    def ids_by_text(
        self, text_indices: np.ndarray, window_indices: np.ndarray, n_texts: int
    ) -> list[list[str]]:
        """Return the matched item ids for each text, given the text index and window index of every match."""
        text_indices, window_indices = np.divmod(
            np.unique(text_indices << 32 | window_indices), 1 << 32
        )
        counts = self.bounds[window_indices + 1] - self.bounds[window_indices]
        pairs = np.unique(
            np.repeat(text_indices, counts) << 32
            | self.items[concat_ranges(self.bounds[window_indices], counts)]
        )
        matched_ids: list[list[str]] = [[] for _ in range(n_texts)]
        for text_index, item_index in zip(*np.divmod(pairs, 1 << 32)):
            if self.item_ids[item_index] is not None:
                matched_ids[text_index].append(self.item_ids[item_index])
        return matched_ids


def _search_shard(
    texts: pa.Array, previous_spans: pa.Array, windows: _BenchmarkWindows
) -> Columns:
    """Index one shard, search it for all windows, and merge the matches with the spans from previous blocks."""
    chunk = TextChunk.of_bytes(texts)
    words = _ChunkWords.of(chunk)
    codes = (
        pc.index_in(words.values, windows.vocabulary)
        .fill_null(_SEPARATOR_SYMBOL - _FIRST_WORD_SYMBOL)
        .to_numpy()
    )
    symbols = np.insert(codes + _FIRST_WORD_SYMBOL, words.firsts[1:], _SEPARATOR_SYMBOL)
    shard = TextChunk(symbols, words.firsts + np.arange(len(words.firsts)))

    window_indices, starts = FMIndex(
        symbols, _FIRST_WORD_SYMBOL + len(windows.vocabulary)
    ).find(windows.phrases)
    ends = starts + np.count_nonzero(windows.phrases[window_indices] != END, axis=1)
    item_ids = windows.ids_by_text(
        np.searchsorted(shard.bounds, starts, "right") - 1, window_indices, len(texts)
    )

    flat_spans = previous_spans.flatten()
    text_offsets = np.repeat(
        shard.bounds[:-1], pc.list_value_length(previous_spans).to_numpy()
    )
    starts = np.concatenate(
        [starts, text_offsets + flat_spans.field("first_word").to_numpy()]
    )
    ends = np.concatenate(
        [ends, text_offsets + flat_spans.field("end_word").to_numpy()]
    )
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(symbols))
        - np.bincount(ends, minlength=len(symbols))
    )
    starts, ends = find_runs(coverage > 0)
    text_indices = shard.owners(starts)

    spans: list[list[tuple[int, ...]]] = [[] for _ in range(len(texts))]
    clean_texts: list[str | None] = [None] * len(texts)
    for text_index, group in groupby(
        range(len(text_indices)), text_indices.__getitem__
    ):
        span_indices = list(group)
        spans[text_index] = _to_document_spans(
            chunk,
            words,
            text_index,
            starts[span_indices] - text_index,
            ends[span_indices] - text_index,
        )
        clean_texts[text_index] = replace_spans(
            texts[text_index].as_py(), [(*span[2:], "") for span in spans[text_index]]
        )
    return {
        "n_words": np.diff(words.firsts),
        "n_hit": np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        "item_ids": item_ids,
        "removal_spans": spans,
        "clean_text": clean_texts,
    }


def _to_document_spans(
    chunk: TextChunk,
    words: _ChunkWords,
    text_index: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[tuple]:
    """Convert one document's chunk-relative word ranges to document-relative word and code point offsets."""
    text_start = chunk.bounds[text_index]
    first_word = words.firsts[text_index]
    code_point_offsets = lengths_to_offsets(
        chunk.symbols[text_start : chunk.bounds[text_index + 1]] & 0xC0 != 0x80
    )
    span_bounds = (
        code_point_offsets[words.starts[starts] - text_start],
        code_point_offsets[words.ends[ends - 1] - text_start],
    )
    return [
        tuple(span)
        for span in np.column_stack(
            [starts - first_word, ends - first_word, *span_bounds]
        ).tolist()
    ]
