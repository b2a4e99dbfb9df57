"""Tokenised corpus storage: headerless shards of fixed-length sequences, plus a layout file."""

import hashlib
import json
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
from pyarrow import fs

from tallyloom.llm.feistel import FeistelPermutation

LAYOUT_FILE = "layout.json"
READ_BYTES = 4 << 20


@dataclass(frozen=True)
class ShardSet:
    """A stream of ``n_tokens`` token ids, split into sequences and stored in training order.

    Slot ``s`` is in shard ``s // shard_sequences`` at byte offset ``s % shard_sequences * stride``.
    The last sequence of the stream is padded with ``end_id``, the end-of-document token.
    """

    folder: str
    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def open(cls, folder: str) -> "ShardSet":
        """Load a completed shard set from its layout file."""
        filesystem, path = _resolve_path(folder, LAYOUT_FILE)
        with filesystem.open_input_stream(path) as stream:
            return cls(**json.loads(stream.read()) | {"folder": folder})

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partial."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation whose ``forward`` maps a sequence's stream index to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at ``first_slot`` so training can resume."""
        for shard in range(first_slot // self.shard_sequences, self.n_shards):
            for _, sequences in self.read_shard(shard, first_slot):
                yield from sequences

    def read_shard(
        self, shard: int, first_slot: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Read one shard from ``first_slot``, yielding (start slot, sequence matrix) batches."""
        start_slot = shard * self.shard_sequences
        end_slot = min(start_slot + self.shard_sequences, self.n_sequences)
        batch_size = max(READ_BYTES // self.stride, 1)
        filesystem, path = _resolve_path(self.folder, shard_name(shard))
        with filesystem.open_input_file(path) as file:
            for slot in range(max(first_slot, start_slot), end_slot, batch_size):
                n_rows = min(batch_size, end_slot - slot)
                data = file.read_at(
                    n_rows * self.stride, (slot - start_slot) * self.stride
                )
                yield slot, np.frombuffer(data, self.dtype).reshape(
                    n_rows, self.sequence_length
                )

    def write_shard(self, shard: int, chunks: Iterable[bytes]) -> str:
        """Write one shard and return its SHA-256 hex digest."""
        return _write_atomically(self.folder, shard_name(shard), chunks)

    def finish(self) -> None:
        """Write the layout file, which also serves as the completion marker."""
        layout = {
            name: value for name, value in asdict(self).items() if name != "folder"
        }
        _write_atomically(
            self.folder, LAYOUT_FILE, [json.dumps(layout, indent=2).encode()]
        )


def shard_name(shard: int) -> str:
    """Return the file name of a shard; names sort in training order."""
    return f"shard-{shard:08d}.bin"


def _write_atomically(folder: str, name: str, chunks: Iterable[bytes]) -> str:
    """Write to a unique temporary file and rename it, so a retry can't leave a partial file."""
    filesystem, path = _resolve_path(folder, name)
    _, temp_path = _resolve_path(folder, f".{name}.{uuid.uuid4().hex}")
    digest = hashlib.sha256()
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    filesystem.move(temp_path, path)
    return digest.hexdigest()


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or ":/" not in folder:
        local_dir = folder.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), os.path.abspath(os.path.join(local_dir, name))
    filesystem, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return filesystem, f"{root}/{name}"
