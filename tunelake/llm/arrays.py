"""NumPy helpers for processing text chunks within a task: byte buffers, tokenization, hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per chunk. Temporary arrays take tens of times as much memory.
CHUNK_BYTES = 1 << 19
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lookup tables that flag word bytes: everything except whitespace, or only letters, digits and non-ASCII.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most `chunk_bytes`, excluding each slice's first text. Texts are never split."""
    ends = np.cumsum(
        np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64) + 16
    )
    split_indices = np.flatnonzero(np.diff(ends // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_row_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - counts_to_offsets(counts)[rows]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode an array, returning the value and length of each run."""
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning each key's index and whether it was found."""
    if not len(sorted_values):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row. Positions must increase across rows."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = rows[order]
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return starts[is_start], max_ends[np.roll(is_start, -1)], rows[is_start]


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each list."""
    return np.asarray(pc.list_flatten(column)), np.asarray(
        pc.list_value_length(column), dtype=np.int64
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


class TokenizedTexts:
    """The words in a chunk of texts, with A-Z lowercased, stored as byte ranges into the concatenated texts."""

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        data, self.text_offsets = pack_texts(texts)
        lowercased = data.tobytes().lower()
        self._data = np.frombuffer(lowercased, np.uint8)
        self._inside = np.frombuffer(lowercased.translate(word_byte_table), bool)
        prev_in_word = np.concatenate([[False], self._inside])
        next_in_word = np.concatenate([self._inside, [False]])
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self._data[self._inside]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, summed over its 8-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        word_idx, block_idx = expand_row_indices(block_counts)
        excess_bytes = np.maximum(8 * (block_idx + 1) - lengths[word_idx], 0)
        blocks = sliding_uint64(self._data)[self.starts[word_idx] + 8 * block_idx] << (
            8 * excess_bytes
        ).view(np.uint64)
        sums = np.add.reduceat(
            mix64(blocks + block_idx.view(np.uint64) * HASH_MULTIPLIER),
            counts_to_offsets(block_counts)[:-1],
        )
        return sums + lengths.view(np.uint64)
