"""Contiguous NumPy buffers for vectorized text processing, avoiding Python loops over words or bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_RUNS_PER_STEP = 16_384


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts stored contiguously in ``data``; text i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a buffer from an Arrow string or binary column, treating nulls as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        all_texts = cls(
            np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
        )
        return all_texts.slice(values.offset, values.offset + len(values))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def slice(self, start: int, end: int) -> Texts:
        """Return the texts in ``[start, end)`` without copying their bytes."""
        offsets = self.offsets[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def chunks(self, max_bytes: int) -> Iterator[tuple[int, Texts]]:
        """Yield ``(start index, slice)`` chunks of at most ``max_bytes``. A longer text gets its own chunk."""
        start = 0
        while start < len(self):
            end = max(
                start + 1,
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_bytes, "right"
                    )
                )
                - 1,
            )
            yield start, self.slice(start, end)
            start = end

    def cut(self, max_bytes: int) -> tuple[Texts, np.ndarray]:
        """Split each text evenly into the fewest segments of at most ``max_bytes``.

        Return the segments and the index of each segment's source text. An empty text produces one empty segment.
        """
        n_segments = np.maximum(1, -(-self.lengths // max_bytes))
        text_idx, segment_idx = expand_group_indices(n_segments)
        starts = (
            self.offsets[text_idx]
            + segment_idx * self.lengths[text_idx] // n_segments[text_idx]
        )
        return Texts(self.data, np.append(starts, len(self.data))), text_idx

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def as_bytes(column: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of bytes, treating nulls as empty."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(column: pa.Array) -> list[str]:
    """Decode the values from ``as_bytes``, replacing invalid UTF-8 with U+FFFD."""
    return [value.decode(errors="replace") for value in as_bytes(column)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def hash_runs(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each run ``symbols[start:end]``. Runs must be sorted and non-empty."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _RUNS_PER_STEP):
        batch = slice(batch_start, batch_start + _RUNS_PER_STEP)
        low = int(starts[batch_start])
        high = int(ends[batch][-1])
        powers = np.cumprod(np.full(high - low, _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(symbols[low:high] * powers, out=prefix_sums[1:])
        # Cancel the power contributed by the run's buffer offset so that the hash is position-independent.
        inverse_powers = powers[high - 1 - starts[batch]] * np.uint64(
            pow(_HASH_BASE, low - high, 2**64)
        )
        hashes[batch] = (
            prefix_sums[ends[batch] - low] - prefix_sums[starts[batch] - low]
        ) * inverse_powers
    return splitmix64_finalize(hashes)


def hash_adjacent_pairs(hashes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each adjacent pair."""
    return splitmix64_finalize(hashes[:-1] * np.uint64(_HASH_BASE) + hashes[1:])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
