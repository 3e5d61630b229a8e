"""Shuffle small fixed-size entries in bulk by packing a task's entries for each destination into one Spark row."""

import numpy as np
import pyarrow as pa

from lakeloom.llm.arrays import get_data_buffer

SHUFFLE_BLOCK_SCHEMA = "address int, sender int, entries binary"


def pack_shuffle_blocks(
    entries: np.ndarray, partition_ids: np.ndarray, sender: int = 0
) -> pa.Table:
    """Pack entries into one shuffle block per non-empty destination partition, with its id in `address`."""
    partition_ids = partition_ids.astype(np.int32)
    if (partition_ids[1:] < partition_ids[:-1]).any():
        # Downcast to the smallest dtype so NumPy can use radix sort.
        order = partition_ids.astype(np.min_scalar_type(partition_ids.max())).argsort(
            kind="stable"
        )
        entries = entries.take(order)
        partition_ids = partition_ids.take(order)
    block_starts = np.flatnonzero(np.diff(partition_ids, prepend=np.int32(-1)) > 0)
    offsets = np.append(block_starts, len(entries)) * entries.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(entries).view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(
        pa.large_binary(), len(block_starts), buffers
    ).cast(pa.binary())
    senders = np.full(len(block_starts), sender, np.int32)
    return pa.table(
        {"address": partition_ids[block_starts], "sender": senders, "entries": payloads}
    )


def unpack_shuffle_blocks(
    shuffle_blocks: pa.Table, entry_dtype: np.dtype
) -> np.ndarray:
    """Unpack shuffle blocks into a single array of entries, preserving order."""
    return get_data_buffer(shuffle_blocks["entries"].combine_chunks()).view(entry_dtype)
