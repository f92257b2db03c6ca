"""Segments batches of words into vocabulary pieces with a Viterbi search vectorized in NumPy.

For a unigram model, the best path has the highest total score. BPE scores only define the merge order, but a
segmentation matches the BPE output if and only if BPE would leave every pair of adjacent pieces unchanged
(Berglund and van der Merwe, NCMA 2023). The same search therefore handles BPE: a transition between two pieces
scores zero if the pair is unchanged and negative infinity otherwise, which leaves exactly one valid path.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from ledgersift.llm.chunks import HASH_BASE
from ledgersift.llm.piece_model import PieceKind, PieceModel

NO_PIECE = -1

_DIRECTORY_BITS = 19
_MEMO_BITS = 20


class PieceHashIndex:
    """A sorted index of piece hashes, with a lookup table on the leading bits to avoid a binary search."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(hashes)
        self._keys = np.append(hashes[order], ~np.uint64(0))
        self._ids = np.append(ids[order], NO_PIECE).astype(np.int32)
        leading_bits = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, leading_bits).astype(
            np.min_scalar_type(len(hashes))
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or ``NO_PIECE`` if there is no match."""
        queries = hashes.ravel()
        slots = self._directory.take(
            (queries >> (64 - _DIRECTORY_BITS)).view(np.int64)
        ).astype(np.int64)
        keys = self._keys.take(slots)
        pending = np.flatnonzero(keys < queries)
        while len(pending):
            slots[pending] += 1
            keys[pending] = self._keys[slots[pending]]
            pending = pending[keys[pending] < queries[pending]]
        return ((self._ids.take(slots) + 1) * (keys == queries) - 1).reshape(
            hashes.shape
        )


class PieceLattice:
    """Viterbi segmentation over a fixed vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        ids = model.ids_of(PieceKind.NORMAL)
        (self.unknown,) = model.ids_of(PieceKind.UNKNOWN).values()
        self._longest = max(map(len, ids), default=1)
        hashes = np.array([_hash(piece.text) for piece in model.pieces], np.uint64)
        normal_ids = np.array(list(ids.values()), np.int64)
        self._keys = PieceHashIndex(hashes[normal_ids], normal_ids)
        self._merges = (
            _BpeMergeChecker(model, self._keys, hashes, self.unknown)
            if model.is_bpe
            else None
        )

        # The extra trailing entry is the score for NO_PIECE (index -1).
        scores = [0.0 if model.is_bpe else piece.score for piece in model.pieces]
        self._scores = np.array([*scores, -np.inf], np.float32)
        self._scores[self.unknown] = self._scores[normal_ids].min(initial=0) - 10

    def cut(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment words and return the id of the piece starting at each code point, or ``NO_PIECE``.

        Word ``i`` is ``code_points[offsets[i] : offsets[i + 1]]``. Words are sorted by descending length, so words of
        equal length finish on the same step and the active words always occupy the leading columns.
        """
        lengths = np.diff(offsets)
        by_length = np.argsort(-lengths, kind="stable")
        starts = offsets[by_length]
        lengths = lengths[by_length]
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        backpointers = self._forward(code_points, starts, n_active)

        pieces = np.full(len(code_points), NO_PIECE, np.int32)
        remaining_lengths = lengths
        for end in range(len(backpointers), 0, -1):
            piece_lengths, ids = backpointers.pop()
            word_indices = np.flatnonzero(
                remaining_lengths[: len(piece_lengths)] == end
            )
            remaining_lengths[word_indices] -= piece_lengths[word_indices]
            pieces[starts[word_indices] + remaining_lengths[word_indices]] = ids[
                word_indices
            ]
        return pieces

    def _forward(
        self, code_points: np.ndarray, starts: np.ndarray, n_active: np.ndarray
    ) -> list[np.ndarray]:
        """Return backpointers per position: the length and id of the last piece on each word prefix's best path.

        Row ``k`` of the state tracks the piece of ``k + 1`` characters ending at the current position: its hash,
        plus the score and last piece of the best path leading up to it.
        """
        hashes = np.zeros((1, len(starts)), np.uint64)
        scores = np.zeros(hashes.shape, np.float32)
        prev_ids = np.full(hashes.shape, self.unknown, np.int32)
        backpointers, max_lookback = [], self._longest - 1
        for position, count in enumerate(n_active):
            scores = scores[:, :count]
            prev_ids = prev_ids[:, :count]
            hashes = (
                hashes[:, :count]
                + (code_points[starts[:count] + position] + np.uint64(1))
            ) * HASH_BASE
            ids = self._keys.find(hashes)
            ids[0, ids[0] == NO_PIECE] = self.unknown
            path_scores = scores + self._scores[ids]
            if self._merges:
                hits = np.flatnonzero(ids != NO_PIECE)
                path_scores.put(
                    hits.compress(
                        self._merges.cross(prev_ids.take(hits), ids.take(hits))
                    ),
                    -np.inf,
                )
            best_rows = path_scores.argmax(axis=0)
            best_indices = best_rows * count + np.arange(count)
            backpointers.append(
                np.array([best_rows + 1, ids.take(best_indices)], np.int32)
            )
            hashes = np.concatenate(
                [np.zeros((1, count), np.uint64), hashes[:max_lookback]]
            )
            scores = np.concatenate(
                [path_scores.take(best_indices)[None], scores[:max_lookback]]
            )
            prev_ids = np.concatenate([backpointers[-1][1:], prev_ids[:max_lookback]])
        return backpointers


class _BpeMergeChecker:
    """Checks whether BPE would merge across the boundary between two pieces by replaying their merge sequences."""

    def __init__(
        self,
        model: PieceModel,
        hash_index: PieceHashIndex,
        hashes: np.ndarray,
        unknown: int,
    ) -> None:
        ids = model.ids_of(PieceKind.NORMAL)
        priorities = {
            text: model.pieces[piece_id].score for text, piece_id in ids.items()
        }
        self._keys = hash_index
        self._hashes = hashes
        self._unknown = unknown
        self._shifts = HASH_BASE ** np.array(
            [len(piece.text) for piece in model.pieces], np.uint64
        )
        self._priorities = np.array(
            [*[piece.score for piece in model.pieces], -np.inf], np.float32
        )
        self._memo: np.ndarray | None = None

        # Indexed by (piece id, merges applied): the first symbol, the last symbol and the next merge's priority.
        shape = (len(model.pieces), max(map(len, ids), default=1))
        self._firsts = np.zeros(shape, np.int32)
        self._lasts = np.zeros(shape, np.int32)
        self._next = np.full(shape, -np.inf, np.float32)
        self._is_never_built = np.zeros(len(model.pieces), bool)
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                self._firsts[piece_id, step], self._lasts[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                pair_priorities = [
                    priorities.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if max(pair_priorities, default=-np.inf) == -np.inf:
                    break
                merge_pos = pair_priorities.index(max(pair_priorities))
                self._next[piece_id, step] = pair_priorities[merge_pos]
                symbols[merge_pos : merge_pos + 2] = [
                    symbols[merge_pos] + symbols[merge_pos + 1]
                ]
            self._is_never_built[piece_id] = len(symbols) > 1

    def cross(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs BPE would segment differently. Results are memoized in a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)
        pairs = left.astype(np.int64) * len(self._hashes) + right
        slots = (pairs.view(np.uint64) * HASH_BASE >> (64 - _MEMO_BITS)).view(np.int64)
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            self._memo[slots[misses]] = entries[misses] = pairs[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order, leftmost first on ties, to detect cross-boundary merges."""
        is_invalid = self._is_never_built[right]
        pending = np.flatnonzero(
            ~is_invalid & (left != self._unknown) & (right != self._unknown)
        )
        l_pos, r_pos = (
            ids[pending].astype(np.int64) * self._next.shape[1] for ids in (left, right)
        )
        while len(pending):
            last = self._lasts.take(l_pos)
            first = self._firsts.take(r_pos)
            merged_ids = self._keys.find(
                self._hashes[last] * self._shifts[first] + self._hashes[first]
            )
            boundary_priority = self._priorities[merged_ids]
            l_priority = self._next.take(l_pos)
            r_priority = self._next.take(r_pos)
            crosses_boundary = (boundary_priority > l_priority) & (
                boundary_priority >= r_priority
            )
            is_invalid[pending[crosses_boundary]] = True
            active = ~crosses_boundary & (np.maximum(l_priority, r_priority) > -np.inf)
            l_pos = (l_pos + (l_priority >= r_priority))[active]
            r_pos = (r_pos + (l_priority < r_priority))[active]
            pending = pending[active]
        return is_invalid


def _hash(text: str) -> int:
    value, base = 0, int(HASH_BASE)
    for character in text:
        value = (value + ord(character) + 1) * base % (1 << 64)
    return value
