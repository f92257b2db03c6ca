"""An FM-index (Ferragina and Manzini, FOCS 2000) over one shard's words, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from ledgersift.llm.chunks import lengths_to_offsets, concat_ranges

# Sentinel that terminates the indexed sequence and left-pads short phrases. All other symbols are greater.
END = 0


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_clear = len(bits) - self._set_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._set_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the matrix layout of Claude and Navarro, SPIRE 2012).

    Levels split on the least significant bit first, so the leaves are sorted by symbol. A descent therefore
    yields a symbol's rank plus the count of smaller symbols, which is the LF mapping used by the FM-index.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._levels = []
        for bit in range(depth):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's rank at its position plus the total count of smaller symbols.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            n_set = level.rank(positions)
            positions = np.where(is_set, level.n_clear + n_set, positions - n_set)
        return positions


class FMIndex:
    """A Burrows-Wheeler transform in a wavelet tree, with a suffix array sampled every ``sample_step`` text positions."""

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_step: int = 16
    ) -> None:
        symbols = np.append(symbols, END).astype(np.int32)
        suffixes = suffix_array(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(
            symbols[suffixes - 1], (alphabet_size - 1).bit_length()
        )
        is_sampled = suffixes % sample_step == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match. ``phrases`` holds one phrase per row."""
        phrase_indices, (low, high) = self._search(phrases)
        return np.repeat(phrase_indices, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each phrase's suffix array range by backward search, dropping phrases with no matches."""
        phrase_indices = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[phrase_indices]
            bounds = np.where(
                symbols == END, bounds, self._transform.descend(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            phrase_indices = phrase_indices[has_match]
            bounds = bounds[:, has_match]
        return phrase_indices, bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of an ``END``-terminated sequence by prefix doubling."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return order
