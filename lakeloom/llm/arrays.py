"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers with well-distributed bits, taken from the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(29)
    mixed *= HASH_MULTIPLIERS[1]
    return mixed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Sorting is faster than a hash table when most values are distinct."""
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values.compress(is_first)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices, each totalling at most `target_size` plus the size of its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def get_data_buffer(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split non-null texts on ASCII whitespace and return each word's text index, its word ID, and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = byte_lengths(words) > 0
    encoded = words.dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
        encoded.indices.to_numpy()[non_empty],
        encoded.dictionary,
    )
