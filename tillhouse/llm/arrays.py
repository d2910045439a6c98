"""Ragged arrays backed by flat NumPy buffers, and vectorized hashing utilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: the standard odd multiplier for spreading small integers over 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def ending_with(self, value: int) -> "Ragged":
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first position and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return the `width` bytes starting at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty slice of `data`. The hash depends only on the slice's bytes."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    chunks = sliding_byte_windows(data, 8)[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    chunks <<= (8 - np.minimum(remaining_bytes, 8)) << 3
    prefix_sums = np.cumsum(mix64(chunks + remaining_bytes * GOLDEN_GAMMA))[
        np.cumsum(chunk_counts) - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))
