"""SentencePiece encoding and decoding of a corpus, without a shuffle.

Each task splits its texts into words, encodes each distinct word once per chunk, and gathers the token ids. The
vocabulary is broadcast; its size matches the model file and is independent of the corpus.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgersift.llm.chunks import (
    TextChunk,
    to_binary_array,
    decode_code_points,
    lengths_to_offsets,
)
from ledgersift.llm.piece_lattice import NO_PIECE, PieceLattice
from ledgersift.llm.piece_model import SPACE_MARK, PieceKind, Piece, PieceModel
from ledgersift.llm.tasks import Columns, prepare_tasks, map_text_chunks

# Larger chunks contain more repeated words, so deduplication saves more work.
ENCODING_CHUNK_BYTES = 2 << 20

_DECODING_CHUNK_ROWS = 512
_UNKNOWN_TEXT = " ⁇ "


class Tokenizer:
    """Converts between Arrow arrays of texts and SentencePiece-compatible token ids."""

    def __init__(self, model: PieceModel) -> None:
        self.vocabulary_size = len(model.pieces)
        self.control_ids = model.ids_of(PieceKind.CONTROL)
        self._lattice = PieceLattice(model)
        self._adds_prefix = model.adds_prefix
        self._normalizer = model.normalizer
        self._surfaces = pa.array(map(_surface_bytes, model.pieces), pa.binary())
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(model.ids_of(PieceKind.BYTE).items())],
            np.int32,
        )

        # Allow a word boundary between two bytes unless they belong to one character or are adjacent in some piece.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(text.encode() for text in model.ids_of(PieceKind.NORMAL)),
            np.uint8,
        )
        self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False

        # User-defined pieces are never split or merged. Overlaps resolve to the leftmost-longest match.
        user_pieces = sorted(model.ids_of(PieceKind.USER_DEFINED).items(), reverse=True)
        self._whole_pieces = [text.encode() for text, _ in user_pieces]
        self._whole_ids = pa.array(
            [[piece_id] for _, piece_id in user_pieces], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token ids. The input must not contain nulls."""
        chunk = TextChunk.of_bytes(self._normalized(texts))
        content = np.delete(chunk.symbols, chunk.bounds[1:] - 1)
        bounds = chunk.bounds - np.arange(len(chunk.bounds))
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[bounds] = True
        for start, end in self._whole_spans(content, bounds):
            is_boundary[start:end], is_boundary[[start, end]] = False, True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        user_piece_ids = self._whole_ids.take(
            pc.index_in(
                words.dictionary, pa.array(self._whole_pieces, words.dictionary.type)
            )
        )
        ids_by_word = pc.coalesce(
            user_piece_ids, self._encode_words(words.dictionary)
        ).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, bounds)]
        return (
            _to_list_array(ids, offsets)
            if len(self._byte_ids)
            else self._with_unknowns_joined(ids, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into texts; see ``decode_ids``."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.vocabulary_size),
            flat_ids,
            self._lattice.unknown,
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        text_bytes = pc.binary_join(
            _to_list_array(self._surfaces.take(flat_ids), offsets), b""
        )
        prefix = " " if self._adds_prefix else ""
        texts = [
            text.decode(errors="replace").removeprefix(prefix)
            for text in text_bytes.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._normalizer:
            texts = pa.array(
                map(
                    _load_sentencepiece_model(self._normalizer).normalize,
                    texts.to_pylist(),
                ),
                pa.string(),
            )
        elif self._adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        has_space_marks = pc.any(pc.match_substring_regex(texts, SPACE_MARK)).as_py()
        return (
            pc.replace_substring(texts, SPACE_MARK, " ") if has_space_marks else texts
        )

    def _whole_spans(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._whole_pieces:
            pattern = re.compile(b"|".join(map(re.escape, self._whole_pieces)))
            for start, end in pairwise(bounds):
                yield from (
                    match.span() for match in pattern.finditer(content, start, end)
                )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        content = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        is_char_start = content & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_char_start)
        piece_ids = self._lattice.cut(
            decode_code_points(content), char_offsets[offsets]
        )[char_offsets[1:] - 1]
        is_token = is_char_start & (piece_ids != NO_PIECE)
        if len(self._byte_ids):
            unknown_indices = np.flatnonzero(piece_ids == self._lattice.unknown)
            piece_ids[unknown_indices], is_token[unknown_indices] = (
                self._byte_ids[content[unknown_indices]],
                True,
            )
        return _to_list_array(
            piece_ids.compress(is_token), lengths_to_offsets(is_token)[offsets]
        )

    def _with_unknowns_joined(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Collapse consecutive unknown tokens within each text into one, for models without byte fallback."""
        is_known = ids != self._lattice.unknown
        is_token = is_known | np.roll(is_known, 1)
        is_token[offsets[offsets < len(ids)]] = True
        return _to_list_array(ids[is_token], lengths_to_offsets(is_token)[offsets])


def encode_texts(
    documents: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. A null or empty text has no tokens, and no control tokens are added.

    With ``verify``, also add ``round_trips``, which is true if decoding reproduces the text. It is false if the model
    normalises the text or lacks a character, or if the text contains U+2581, which SentencePiece treats as a space.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts)
        columns = {"token_ids": ids, "n_tokens": pc.list_value_length(ids)}
        return (
            columns
            | {"round_trips": pc.equal(broadcast_tokenizer.value.decode(ids), texts)}
            if verify
            else columns
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trips boolean" if verify else ""
    )
    return map_text_chunks(documents, encode, schema, chunk_bytes=ENCODING_CHUNK_BYTES)


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is null where ``token_ids`` is null.

    Control tokens are dropped, null or unknown ids decode to U+2047, and invalid UTF-8 byte tokens decode to U+FFFD.
    """
    prepare_tasks(df.sparkSession)
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODING_CHUNK_ROWS):
                yield broadcast_tokenizer.value.decode(
                    ids[start : start + _DECODING_CHUNK_ROWS]
                )

    return df.withColumn("text", arrow_udf(decode, "string")("token_ids"))


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {PieceKind.CONTROL: "", PieceKind.UNKNOWN: _UNKNOWN_TEXT}
        .get(piece.kind, piece.text)
        .encode()
    )


@functools.lru_cache(maxsize=1)
def _load_sentencepiece_model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    """Load a model for its precompiled character map, which only the SentencePiece library can apply."""
    return sentencepiece.SentencePieceProcessor(model_proto=content)
