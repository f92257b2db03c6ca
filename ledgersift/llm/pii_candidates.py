"""The segments of a text that could be personal data, each described as a whole."""

from __future__ import annotations

import functools
import operator
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.chunks import (
    HASH_BASE,
    TextChunk,
    SliceHasher,
    characters,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from ledgersift.llm.mixing import hash_features, sum_feature_weights
from ledgersift.llm.pii_examples import UNSPACED_RANGES, build_word_classes
from ledgersift.llm.pii_patterns import PATTERN_KINDS, Span
from ledgersift.llm.semi_crf import Segments

KINDS = (
    *PATTERN_KINDS,
    "name",
    "address",
    "birth_date",
    "national_id",
    "iban",
    "secret",
)
MAX_ENTITY_TOKENS = 8
FEATURE_BITS = 17

# Each token starts up to eight segments, too many to featurize at once for a long text.
_BLOCK_TOKENS = 1 << 13
_UPPER, _LOWER, _CASELESS, _UNSPACED, _DIGIT, _OTHER = b"Aaxc9?"
_IS_ALPHANUMERIC = np.isin(np.arange(128), [_UPPER, _LOWER, _CASELESS, _DIGIT])
_IS_JOINER = np.isin(np.arange(128), list(b"@._%+-/:'"))


class Factor(NamedTuple):
    """A feature group shared across segments. Segment ``i`` uses the weight rows ``rows[:, cases[i]]``."""

    rows: np.ndarray
    cases: np.ndarray


class CandidateBlock(NamedTuple):
    """A batch of segments, identified by their first and last token indices in the chunk, and their features."""

    firsts: np.ndarray
    lasts: np.ndarray
    factors: list[Factor]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per segment and one column per kind."""
        factor_scores = (
            sum_feature_weights(weights, rows).take(cases, axis=0)
            for rows, cases in self.factors
        )
        return functools.reduce(operator.iadd, factor_scores)


class _ChunkViews(NamedTuple):
    """Slice hashers for a chunk's lowercase text, full shapes and short shapes (runs collapsed), plus prefix sums."""

    words: SliceHasher
    exact_shape: SliceHasher
    squeezed: SliceHasher
    changes_before: np.ndarray
    gaps_before: np.ndarray
    digits_before: np.ndarray
    plain_before: np.ndarray
    line_ends: np.ndarray
    matched: np.ndarray


class Candidates:
    """All segments of up to ``MAX_ENTITY_TOKENS`` consecutive tokens within a line, regardless of case or script.

    A token is an alphanumeric run that may contain single joining punctuation marks and a plus before a number.
    Each Chinese or hiragana character is a separate token, because those scripts do not delimit words with spaces.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._chunk = TextChunk.of_code_points(texts)
        self._shapes = shapes = _build_shape_table().take(self._chunk.symbols)
        is_alnum = _IS_ALPHANUMERIC.take(shapes)
        is_joiner = (
            _IS_JOINER.take(shapes) & np.roll(is_alnum, 1) & np.roll(is_alnum, -1)
        )
        starts, ends = find_runs(
            is_alnum
            | is_joiner
            | ((shapes == ord("+")) & (np.roll(shapes, -1) == _DIGIT))
        )
        unspaced = np.flatnonzero(shapes == _UNSPACED)
        insert_at = np.searchsorted(starts, unspaced)
        self._starts = np.insert(starts, insert_at, unspaced)
        self._ends = np.insert(ends, insert_at, unspaced + 1)
        self._first_tokens = np.searchsorted(self._starts, self._chunk.bounds)
        self._owners = self._chunk.owners(self._starts)
        self._striking = np.flatnonzero(
            (shapes == _UPPER) | (shapes == _DIGIT) | (is_joiner & (shapes == ord("@")))
        )

    def segments(self, firsts: np.ndarray, lasts: np.ndarray) -> Segments:
        """Convert chunk-relative token ranges to text-relative segments."""
        offsets = self._first_tokens[self._owners[firsts]]
        return Segments(self._owners[firsts], firsts - offsets, lasts + 1 - offsets)

    def span(self, first: int, last: int, kind: int) -> Span:
        """Return a segment's character span within its text."""
        offset = self._chunk.bounds[self._owners[first]]
        return Span(
            KINDS[kind],
            int(self._starts[first] - offset),
            int(self._ends[last] - offset),
        )

    def kinds_by(
        self, block: CandidateBlock, spans: Sequence[Sequence[Span]]
    ) -> np.ndarray:
        """Label each segment with the kind of the exactly matching span in its text, or -1 if there is none."""
        return _label_segments(block.firsts, block.lasts, self._in_tokens(spans))

    def blocks(
        self, matches: Sequence[Sequence[Span]], block_tokens: int = _BLOCK_TOKENS
    ) -> Iterator[CandidateBlock]:
        """Yield all segments in blocks, ordered by first and last token, given each text's ``pattern_spans``."""
        shapes, n_tokens = self._shapes, len(self._starts)
        is_run_start = (np.diff(shapes, prepend=np.uint8(255)) != 0) | (
            shapes == _UNSPACED
        )
        line_ends = np.searchsorted(self._starts, np.flatnonzero(shapes == ord("\n")))

        def count_per_token(positions: np.ndarray) -> np.ndarray:
            return np.bincount(
                np.searchsorted(self._ends, positions, "right"), minlength=n_tokens
            )

        views = _ChunkViews(
            SliceHasher(characters().lower.take(self._chunk.symbols)),
            SliceHasher(shapes),
            SliceHasher(shapes.compress(is_run_start)),
            lengths_to_offsets(is_run_start),
            self._starts - lengths_to_offsets(self._ends - self._starts)[:-1],
            lengths_to_offsets(count_per_token(np.flatnonzero(shapes == _DIGIT))),
            lengths_to_offsets(count_per_token(self._striking) == 0),
            np.repeat(line_ends, np.diff(line_ends, prepend=0)),
            self._in_tokens(matches),
        )
        for first in range(0, max(n_tokens, 1), block_tokens):
            yield self._describe(
                np.arange(first, min(first + block_tokens, n_tokens)), views
            )

    def _in_tokens(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return the first token, last token and kind of each span that aligns with token boundaries."""
        chunk_spans = [
            (offset + span.start, offset + span.end, KINDS.index(span.kind))
            for offset, doc_spans in zip(self._chunk.bounds.tolist(), spans)
            for span in doc_spans
        ]
        starts, ends, kinds = np.array(chunk_spans, np.int64).reshape(-1, 3).T
        firsts = np.searchsorted(self._starts, starts)
        lasts = np.searchsorted(self._ends, ends)
        is_aligned = (np.append(self._starts, -1)[firsts] == starts) & (
            np.append(self._ends, -1)[lasts] == ends
        )
        return np.stack([firsts, lasts, kinds])[:, is_aligned]

    def _describe(self, start_tokens: np.ndarray, views: _ChunkViews) -> CandidateBlock:
        """Extract features for segments starting at the given consecutive tokens, computing shared features once."""
        (
            hash_text,
            hash_shape,
            hash_runs,
            runs_before,
            gaps_before,
            digits_before,
            plain_before,
        ) = views[:7]
        max_lengths = np.minimum(
            views.line_ends[start_tokens] - start_tokens, MAX_ENTITY_TOKENS
        )
        local_indices = np.arange(len(start_tokens))
        first = np.repeat(local_indices, max_lengths)
        last = concat_ranges(local_indices, max_lengths)
        tokens = start_tokens[:1] + np.arange(last.max(initial=-1) + 1)
        n_tokens = last - first + 1
        start = self._starts[tokens]
        end = self._ends[tokens]
        text_ids = self._owners[tokens]

        def hash_short_shape(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return hash_runs(runs_before[starts], runs_before[ends])

        def get_neighbour_bounds(step: int) -> tuple[np.ndarray, np.ndarray]:
            """Return the bounds of the token ``step`` away, or an empty span at the text boundary if there is none."""
            indices = tokens + step
            exists = (indices >= self._first_tokens[text_ids]) & (
                indices < self._first_tokens[text_ids + 1]
            )
            edge = (
                self._chunk.bounds[text_ids]
                if step < 0
                else self._chunk.bounds[text_ids + 1] - 1
            )
            return tuple(
                np.where(exists, side.take(indices, mode="clip"), edge)
                for side in (self._starts, self._ends)
            )

        before = get_neighbour_bounds(-1)
        after = get_neighbour_bounds(1)
        word = hash_text(start, end)
        prev_word = hash_text(*before)
        prev2_word = hash_text(*get_neighbour_bounds(-2))
        word_class, prev_class, prev2_class = map(
            _lookup_word_classes, (word, prev_word, prev2_word)
        )
        shape = hash_short_shape(start, end)
        left_shape = hash_short_shape(before[0], start)
        gap = hash_text(before[1], start)
        is_multi_token = np.array([[False], [True]])
        first_token_features = [
            _combine_hashes(prev_class, left_shape),
            _combine_hashes(prev_class, prev2_class),
            _combine_hashes(shape, is_multi_token),
            _combine_hashes(word, is_multi_token),
            _combine_hashes(np.stack([word, hash_text(*after)]), is_multi_token),
            hash_text(np.maximum(end - 5, start), end),
            prev_word,
            prev2_word,
            gap,
            left_shape,
            _combine_hashes(prev_word, gap),
            _combine_hashes(prev_word, prev2_word, is_multi_token),
        ]
        last_token_features = [
            _combine_hashes(word, is_multi_token),
            hash_short_shape(end, np.minimum(after[0] + 1, after[1])),
        ]

        firsts, lasts = tokens[first], tokens[last]
        match_kind = _label_segments(firsts, lasts, views.matched)
        low = runs_before[start][first]
        high = runs_before[end][last]
        short_shape = hash_runs(low, high)
        size_bin = _log2_bucket(end[last] - start[first])
        n_digits = digits_before[1:][lasts] - digits_before[firsts]
        extra_gap = np.minimum(
            gaps_before[lasts] - gaps_before[firsts] - (n_tokens - 1), 3
        )
        full_shape = np.zeros(len(first), np.uint64)
        numeric = np.flatnonzero(n_digits)
        full_shape[numeric] = hash_shape(start[first[numeric]], end[last[numeric]])
        uniq, shape_ids = _factorize(
            _combine_hashes(
                short_shape, full_shape, (extra_gap * 8 + size_bin) * 16 + match_kind
            )
        )
        coarse_shape = _combine_hashes(
            np.minimum(n_tokens[uniq], 3),
            _log2_bucket(high[uniq] - low[uniq]),
            n_digits[uniq] > 0,
        )
        short_shape_by_id = short_shape[uniq]
        shape_features = [
            n_tokens[uniq],
            plain_before[lasts[uniq] + 1] - plain_before[firsts[uniq]],
            extra_gap[uniq],
            short_shape_by_id,
            full_shape[uniq],
            _combine_hashes(coarse_shape, size_bin[uniq]),
            _combine_hashes(np.minimum(n_digits[uniq], 24), match_kind[uniq]),
            _combine_hashes(shape[first[uniq]], shape[last[uniq]]),
        ]

        uniq, context_ids = _factorize(
            _combine_hashes(
                _combine_hashes(word_class, prev_class)[first],
                word_class[last],
                shape_ids,
            )
        )
        uniq_first = first[uniq]
        uniq_last = last[uniq]
        shape_id = shape_ids[uniq]
        context_features = [
            _combine_hashes(word_class[uniq_first], short_shape_by_id[shape_id]),
            _combine_hashes(word_class[uniq_last], coarse_shape[shape_id]),
            _combine_hashes(
                word_class[uniq_first], word_class[uniq_last], n_tokens[uniq]
            ),
            _combine_hashes(prev_class[uniq_first], short_shape_by_id[shape_id]),
            _combine_hashes(prev_class[uniq_first], coarse_shape[shape_id]),
        ]

        is_new = (n_tokens == 1) | (
            np.diff(coarse_shape[shape_ids], prepend=np.uint64(0)) != 0
        )
        multi_token_offset = (n_tokens > 1) * len(tokens)
        feature_groups = [
            (first_token_features, first + multi_token_offset),
            (last_token_features, last + multi_token_offset),
            (shape_features, shape_ids),
            (context_features, context_ids),
            (
                [
                    _combine_hashes(
                        prev_word[first[is_new]], coarse_shape[shape_ids[is_new]]
                    )
                ],
                np.cumsum(is_new) - 1,
            ),
        ]
        factors = [
            Factor(
                hash_features(
                    [*map(np.ravel, np.broadcast_arrays(*templates))],
                    FEATURE_BITS,
                    32 * i,
                ),
                cases,
            )
            for i, (templates, cases) in enumerate(feature_groups)
        ]
        return CandidateBlock(firsts, lasts, factors)


def _label_segments(
    firsts: np.ndarray, lasts: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Label each segment with the kind of the exactly matching token span, or -1. Segments must be sorted."""
    segment_keys = np.append(firsts << 32 | lasts, -1)
    span_keys = spans[0] << 32 | spans[1]
    indices = np.searchsorted(segment_keys[:-1], span_keys)
    kinds = np.full(len(firsts), -1)
    is_match = segment_keys[indices] == span_keys
    kinds[indices[is_match]] = spans[2, is_match]
    return kinds


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning a representative index per distinct value and a code per element."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return unique_indices, codes


def _combine_hashes(*values: np.ndarray) -> np.ndarray:
    return functools.reduce(
        lambda acc, value: (acc + value.astype(np.uint64)) * HASH_BASE,
        values,
        np.uint64(1),
    )


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.frexp(np.arange(65))[1].take(counts, mode="clip")


@functools.cache
def _build_shape_table() -> np.ndarray:
    """Build a lookup table from code point to word-shape character.

    Uppercase letters map to A, lowercase letters to a, digits to 9, letters of unspaced scripts to c, and other
    letters and combining marks to x. Remaining ASCII characters are unchanged, and everything else maps to ``?``.
    """
    char_info = characters()
    points = np.arange(len(char_info.lower))
    is_unspaced = np.any(
        [(points >= ord(low)) & (points <= ord(high)) for low, high in UNSPACED_RANGES],
        axis=0,
    )
    is_word_char = char_info.is_letter.copy()
    is_word_char[
        [
            point
            for point in range(0x20000)
            if unicodedata.category(chr(point)) in ("Mn", "Mc")
        ]
    ] = True
    # Exclude variation selectors, which follow symbols rather than letters.
    is_word_char[0xFE00:0xFE10] = False
    is_lower = is_word_char & np.strings.islower(points.astype(np.uint32).view("U1"))
    masks = [
        is_unspaced,
        is_word_char & char_info.is_upper,
        is_lower,
        is_word_char,
        char_info.is_digit,
        points >= 128,
    ]
    return np.select(
        masks, [_UNSPACED, _UPPER, _LOWER, _CASELESS, _DIGIT, _OTHER], points
    ).astype(np.uint8)


def _lookup_word_classes(words: np.ndarray) -> np.ndarray:
    """Return the gazetteer class (given name, title, street type, etc.) of each word hash, or 0 if not found."""
    hashes, classes = _build_gazetteer()
    return classes.take(pc.index_in(pa.array(words), hashes)).fill_null(0).to_numpy()


@functools.cache
def _build_gazetteer() -> tuple[pa.Array, pa.Array]:
    classes = build_word_classes()
    words = TextChunk.of_code_points(pa.array(list(classes)))
    return pa.array(
        SliceHasher(words.symbols)(words.bounds[:-1], words.bounds[1:] - 1)
    ), pa.array(classes.values())
