"""Binary token shard layout, sequence permutation, and a reader for training jobs."""

from __future__ import annotations

import dataclasses
import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow import fs

from ledgersift.llm.chunks import mix64

LAYOUT_FILE = "layout.json"

_FEISTEL_ROUNDS = 6


@dataclasses.dataclass(frozen=True)
class ShardLayout:
    """Layout of headerless shard files: ``shard_sequences`` sequences of ``sequence_tokens`` ids of type ``dtype``."""

    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: int

    @classmethod
    def read(cls, folder: str) -> ShardLayout:
        """Read the layout from a fully written shard folder, given as an absolute path or a URI."""
        filesystem, root = fs.FileSystem.from_uri(folder)
        with filesystem.open_input_stream(f"{root}/{LAYOUT_FILE}") as source:
            return cls(**json.loads(source.read()))

    def to_json(self) -> str:
        """Serialize the layout as JSON for the layout file."""
        return json.dumps(dataclasses.asdict(self), indent=2)

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    def file_name(self, shard: int) -> str:
        """Return the name of a shard's file."""
        return f"shard-{shard:07d}.bin"

    def slots_in(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.n_sequences),
        )

    def slots_of(self, sequence_ids: np.ndarray) -> np.ndarray:
        """Map sequence ids one-to-one to slots. Each id is mapped independently, without a lookup table.

        A Feistel network permutes a domain rounded up to a power of four. Out-of-range results are permuted again until
        they are in range (cycle-walking; Black and Rogaway, CT-RSA 2002), which takes under four steps on average.
        """
        half_bits = max(((self.n_sequences - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        subkeys = np.frombuffer(
            hashlib.shake_128(str(self.key).encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )
        slots = sequence_ids.astype(np.uint64)
        pending = np.arange(len(sequence_ids))
        while len(pending):
            left = slots[pending] >> half_bits
            right = slots[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right + subkey) & mask)
            slots[pending] = left << half_bits | right
            pending = pending[slots[pending] >= self.n_sequences]
        return slots.astype(np.int64)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order. To resume, set ``first_slot`` to the number of sequences already consumed."""
    layout = ShardLayout.read(folder)
    filesystem, root = fs.FileSystem.from_uri(folder)
    for shard in range(first_slot // layout.shard_sequences, layout.n_shards):
        slots = layout.slots_in(shard)
        n_skipped = min(max(first_slot - slots.start, 0), len(slots))
        with filesystem.open_input_file(f"{root}/{layout.file_name(shard)}") as source:
            source.seek(n_skipped * layout.stride)
            for _ in slots[n_skipped:]:
                yield np.frombuffer(source.read(layout.stride), layout.dtype)


def write_file(uri: str, content: np.ndarray) -> None:
    """Write a file atomically. Task retries are idempotent because they write the same bytes."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as sink:
        sink.write(content.ravel())
    filesystem.move(temp_path, path)
