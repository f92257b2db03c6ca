"""Pack a batch of texts into one NumPy array for vectorized processing within a task."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Base for all polynomial hashes: an odd number close to 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Table for ``bytes.translate`` that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class TextChunk(NamedTuple):
    """Concatenated, newline-terminated texts. Text ``i`` starts at offset ``bounds[i]``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> TextChunk:
        """Build a chunk of UTF-8 bytes. ``texts`` must not contain nulls."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds)

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> TextChunk:
        """Build a chunk of Unicode code points. ``texts`` must not contain nulls."""
        return cls(
            decode_code_points(cls.of_bytes(texts).symbols),
            lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1),
        )

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(positions, self.bounds))
        )


class UnicodeProperties(NamedTuple):
    """Unicode properties as arrays indexed by code point."""

    is_letter: np.ndarray
    is_digit: np.ndarray
    is_upper: np.ndarray
    lower: np.ndarray


@functools.cache
def characters() -> UnicodeProperties:
    """Build the Unicode property lookup tables, cached per process."""
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = lower.copy().view("U1")
    is_upper = np.strings.isupper(all_chars)
    lower[is_upper] = [
        ord(letter.lower()[0]) for letter in all_chars[is_upper].tolist()
    ]
    return UnicodeProperties(
        np.strings.isalpha(all_chars), np.strings.isdecimal(all_chars), is_upper, lower
    )


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode an array of UTF-8 bytes into code points."""
    return np.frombuffer(str(utf8, "utf-8").encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte buffer and its ``offsets`` as an Arrow binary array, for exact lookups and dictionary encoding."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on all input bits."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SliceHasher:
    """Polynomial rolling hash that uses prefix sums to hash any slice of an array in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(symbols) + 1, HASH_BASE))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[-2::-1], out=self._sums[1:])
        self._unscale = np.uint64(pow(int(self._powers[-1]), -1, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a hash for each slice that depends only on its content, not its position."""
        return (
            (self._sums[ends] - self._sums[starts]) * self._powers[ends] * self._unscale
        )


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Replace ``(start, end, replacement)`` spans. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(replacements):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
