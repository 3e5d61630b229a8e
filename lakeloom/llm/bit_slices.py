"""Bit-sliced Hamming distances between 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are transposed into bit planes: plane `b` holds bit `b` of every fingerprint, and a block is the 64
fingerprints that share a word in each plane. Distances from a probe to a block are accumulated in the same layout, one
word per counter bit, using carry-save addition.
"""

import numpy as np

from lakeloom.llm.arrays import sizes_to_offsets

LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit and one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs `i < j` of fingerprints in the same bucket with a Hamming distance of at most `radius`.

    Buckets are stored contiguously in `fingerprints` and are all searched at once.
    """
    planes = to_bit_planes(fingerprints)
    probes, blocks, active_masks = _get_candidate_blocks(bucket_sizes)
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full_like(active_masks, ALL_LANES_MASK if bias >> bit & 1 else 0)
        for bit in range(counter_bits)
    ]
    for start_bit in range(0, 64, PLANES_BETWEEN_CHECKS):
        probe_values = fingerprints[probes]
        differences = [
            planes[bit][blocks] ^ -(probe_values >> np.uint64(bit) & np.uint64(1))
            for bit in range(start_bit, start_bit + PLANES_BETWEEN_CHECKS)
        ]
        for left, right in zip(differences[::2], differences[1::2]):
            active_masks &= ~_add_two_bits(counters, left, right)
        remaining = np.flatnonzero(active_masks)
        probes, blocks, active_masks, *counters = (
            array[remaining] for array in (probes, blocks, active_masks, *counters)
        )
    match_indices, lanes = np.nonzero(unpack_bits(active_masks))
    return probes[match_indices], blocks[match_indices] * LANES + lanes


def _add_two_bits(
    counters: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add two bits to each lane's counter in place, and return a mask of the lanes that overflow."""
    partial_sum = left ^ right
    carry = left & right | partial_sum & counters[0]
    counters[0] ^= partial_sum
    for bit in range(1, len(counters)):
        counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
    return carry


def _get_candidate_blocks(
    bucket_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe with every block containing later members of its bucket, plus a lane mask of those members."""
    last = np.repeat(sizes_to_offsets(bucket_sizes)[1:] - 1, bucket_sizes)
    first = np.arange(1, len(last) + 1)
    block_counts = np.where(first <= last, last // LANES - first // LANES + 1, 0)
    probes = np.repeat(np.arange(len(last)), block_counts)
    blocks = (
        first[probes] // LANES
        + np.arange(len(probes))
        - sizes_to_offsets(block_counts)[probes]
    )
    skip_low = np.maximum(first[probes] - blocks * LANES, 0).astype(np.uint64)
    skip_high = np.maximum((blocks + 1) * LANES - 1 - last[probes], 0).astype(np.uint64)
    return probes, blocks, ALL_LANES_MASK << skip_low & ALL_LANES_MASK >> skip_high
