"""Build a sparse suffix array of a corpus using distributed prefix doubling.

Prefix doubling follows Manber and Myers, "Suffix arrays" (1993), with unique suffixes discarded as in Dementiev
et al., "Better external memory suffix array construction" (2008). One row per byte would make each sort dozens of
times larger than the corpus, so only suffixes at anchors are ranked. Anchors are selected by winnowing (Schleimer et
al., 2003): every window contains one, and identical windows have it at the same offset.

A suffix's rank is the position of the first suffix it ties with in sort order. Unique suffixes are dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, octet_length, struct
from pyspark.sql.types import IntegerType, StructType

from lakeloom.frames import union_all
from lakeloom.llm.arrays import (
    HASH_MULTIPLIERS,
    byte_lengths,
    sliding_uint64_view,
    get_data_buffer,
    sizes_to_offsets,
    mix64,
)
from lakeloom.llm.documents import DOC_KEY_COLUMNS, materialize_and_release_shuffle
from lakeloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    pack_shuffle_blocks,
    unpack_shuffle_blocks,
)

POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
# Anchors are selected in chunks that fit in the CPU cache; an offset within a chunk fits in the low bits of a hash.
CHUNK_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 32) - 1)
# Number of suffixes a task sorts at once, and the per-batch count above which a key is considered hot (`frequent`).
SUFFIX_BATCH_SIZE = 1 << 18
FREQUENCY_THRESHOLD = 32

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class MinimizerConfig:
    """Minimizer sampling parameters.

    Each window of `window` bytes is anchored at the `seed`-byte substring whose leading bytes have the smallest hash.
    """

    window: int

    @property
    def seed(self) -> int:
        """Seed length in bytes: more than half a window, so the seeds of consecutive anchors leave no gaps."""
        return self.window // 2 + 1

    @property
    def margin(self) -> int:
        """Number of bytes in a window outside its seed."""
        return self.window - self.seed


def find_duplicate_seeds(texts: DataFrame, sampling: MinimizerConfig) -> DataFrame:
    """Return `POSITION_COLUMNS` and `rank` for anchors whose seed also occurs at another anchor.

    `texts` must have `DOC_KEY_COLUMNS` and `bytes`.
    """
    schema = StructType.fromDDL(
        "doc bigint, variant int, start int, fingerprint bigint"
    )
    n_bytes = texts.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    estimated_anchors = 2 * n_bytes // (sampling.margin + 2)
    return rerank(
        texts,
        ["fingerprint"],
        estimated_anchors,
        partial(_iter_anchor_batches, sampling),
        schema,
    )


def find_long_repeated_prefixes(
    seeds: DataFrame, sampling: MinimizerConfig
) -> DataFrame:
    """Return `POSITION_COLUMNS` and `end` for prefixes that are at least one window long and still tied.

    Each pass pairs a suffix's rank with the rank 1, 2, 4, ... anchors ahead, then sorts and reranks the pairs.
    A suffix is excluded from later passes once it is unique or its ranked prefix reaches the window length.
    """
    tied_suffixes = seeds.withColumn("end", col("start") + sampling.seed)
    covers_window = col("end") - col("start") >= sampling.window
    result_dfs, offset = [tied_suffixes.limit(0)], 1
    while n_tied := tied_suffixes.count():
        ranked_suffixes = rerank(
            _build_rank_pairs(tied_suffixes, offset),
            ["head", "distance", "tail"],
            n_tied,
        )
        result_dfs.append(ranked_suffixes.filter(covers_window))
        tied_suffixes = ranked_suffixes.filter(~covers_window)
        offset = 2 * offset
    return union_all(result_dfs).drop("rank")


def _build_rank_pairs(tied_suffixes: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's rank with the rank `offset` anchors ahead.

    Two adjacent or overlapping ranked prefixes, plus the distance between them, determine every byte of their union.

    A prefix that overlaps an identical prefix lies in periodic text, which has an anchor in every period. Doubling
    would converge slowly there, so such text is handled by byte comparison instead.
    """
    lead_prefix = lead(struct("start", "end", "rank"), offset).over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    )
    return (
        tied_suffixes.withColumn("ahead", lead_prefix)
        .filter("ahead.start <= end AND ahead.rank <> rank")
        .selectExpr(
            *POSITION_COLUMNS,
            "ahead.end AS end",
            "rank AS head",
            "ahead.start - start AS distance",
            "ahead.rank AS tail",
        )
    )


def rerank(
    df: DataFrame,
    key_columns: Sequence[str],
    estimated_count: int,
    extract_suffixes: Callable[[Batches], Batches] = iter,
    schema: StructType | None = None,
) -> DataFrame:
    """Replace `key_columns` with `rank` for about `estimated_count` suffixes, dropping those with a unique key.

    The suffixes are the rows of `df`, or the output of `extract_suffixes` described by `schema`. They are sorted by
    key hash and then by key. Hashes are uniformly distributed, so range partitioning needs no sampling.

    Suffixes with a hot key are distributed round-robin across all partitions. One stays in the key's own partition to
    mark the key as hot there. They get a negative rank derived from the key, so tasks agree without coordination.
    """
    schema = schema or df.schema
    dtype_fields = [
        (field.name, "<i4" if field.dataType == IntegerType() else "<i8")
        for field in schema
    ]
    record_dtype = np.dtype([*dtype_fields, ("frequent", "?")])
    n_partitions = 1 + estimated_count // SUFFIX_BATCH_SIZE
    shuffle_blocks = df.mapInArrow(
        lambda batches: _pack_suffixes(
            record_dtype, key_columns, n_partitions, extract_suffixes(batches)
        ),
        SHUFFLE_BLOCK_SCHEMA,
    )
    output_schema = StructType(
        [field for field in schema if field.name not in key_columns]
    ).add("rank", "long")
    return materialize_and_release_shuffle(
        shuffle_blocks.groupBy("address").applyInArrow(
            lambda blocks: _rank_suffixes(record_dtype, key_columns, blocks),
            output_schema,
        ),
        "suffix-ranks",
    )


def _pack_suffixes(
    record_dtype: np.dtype,
    key_columns: Sequence[str],
    n_partitions: int,
    batches: Batches,
) -> Batches:
    for table in _coalesce_batches(batches):
        suffixes = np.empty(len(table), record_dtype)
        for column in table.column_names:
            suffixes[column] = table[column].to_numpy()
        hashes = _hash_keys(suffixes, key_columns)
        order = hashes.argsort()
        suffixes = suffixes.take(order)
        hashes = hashes.take(order)
        run_starts, run_lengths = _find_runs(hashes)
        suffixes["frequent"] = run_lengths > FREQUENCY_THRESHOLD
        salts = (np.arange(len(suffixes)) - run_starts) * suffixes["frequent"]
        yield from pack_shuffle_blocks(
            suffixes, (((hashes >> 32) * n_partitions >> 31) + salts) % n_partitions
        ).to_batches()


def _rank_suffixes(
    record_dtype: np.dtype, key_columns: Sequence[str], shuffle_blocks: pa.Table
) -> pa.Table:
    suffixes = unpack_shuffle_blocks(shuffle_blocks, record_dtype)
    hashes = _hash_keys(suffixes, key_columns)
    order = hashes.argsort(kind="stable")
    run_starts, run_lengths = _find_runs(
        *(suffixes[column][order] for column in key_columns)
    )
    # Sorting by the full key is slower, so only do it when there is a hash collision.
    if not np.array_equal(run_starts, _find_runs(hashes[order])[0]):
        order = np.lexsort([*(suffixes[column] for column in key_columns), hashes])
        run_starts, run_lengths = _find_runs(
            *(suffixes[column][order] for column in key_columns)
        )
    is_hot_key = np.bincount(run_starts, suffixes["frequent"][order])[run_starts] > 0
    ranks = np.where(
        is_hot_key,
        ~hashes[order],
        (shuffle_blocks["address"][0].as_py() << 32) + run_starts,
    )
    is_tied = is_hot_key | (run_lengths > 1)
    tied_suffixes = suffixes.take(order[is_tied])
    passthrough_columns = {
        column: np.ascontiguousarray(tied_suffixes[column])
        for column in record_dtype.names[:-1]
        if column not in key_columns
    }
    return pa.table(passthrough_columns | {"rank": ranks[is_tied]})


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= SUFFIX_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _hash_keys(suffixes: np.ndarray, key_columns: Sequence[str]) -> np.ndarray:
    """Return a non-negative 63-bit hash of each suffix's key."""
    hashes = np.zeros(len(suffixes), np.uint64)
    for column in key_columns:
        hashes = mix64(hashes + suffixes[column].astype(np.uint64))
    return (hashes >> np.uint64(1)).view(np.int64)


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the start index and length of its run of consecutive equal rows."""
    run_lengths = np.bincount(
        sizes_to_offsets(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
    )
    return sizes_to_offsets(run_lengths)[:-1].repeat(run_lengths), run_lengths.repeat(
        run_lengths
    )


def _iter_anchor_batches(sampling: MinimizerConfig, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = get_data_buffer(batch["bytes"]), sizes_to_offsets(
            byte_lengths(batch["bytes"])
        )
        chunks = [
            _find_anchors(data, chunk_start, sampling)
            for chunk_start in range(0, len(data) - sampling.window + 1, CHUNK_SIZE)
        ]
        if not chunks:
            continue
        positions, fingerprints, first_window, last_window = map(
            np.concatenate, zip(*chunks)
        )
        doc_indices = np.searchsorted(offsets, positions, side="right") - 1
        # The texts were scanned as one buffer. Keep anchors with a window fully inside their text, then deduplicate.
        valid_indices = np.flatnonzero(
            first_window.clip(min=offsets[doc_indices])
            <= last_window.clip(max=offsets[doc_indices + 1] - sampling.window)
        )
        valid_indices = valid_indices[np.diff(positions[valid_indices], prepend=-1) > 0]
        starts = (positions - offsets[doc_indices]).astype(np.int32)
        columns = [
            *batch.select(DOC_KEY_COLUMNS).take(doc_indices[valid_indices]).columns,
            starts[valid_indices],
            fingerprints[valid_indices],
        ]
        yield pa.record_batch(columns, names=[*POSITION_COLUMNS, "fingerprint"])


def _find_anchors(
    data: np.ndarray, chunk_start: int, sampling: MinimizerConfig
) -> tuple[np.ndarray, ...]:
    """Return the position, seed hash, and first and last window start of each anchor in the chunk at `chunk_start`."""
    word_size = min(sampling.seed, 8)
    words = sliding_uint64_view(
        data[chunk_start : chunk_start + CHUNK_SIZE + sampling.window - 1]
    ) & np.uint64(256**word_size - 1)
    n_seeds = len(words) - sampling.seed + 1
    minimizers = words[:n_seeds] * HASH_MULTIPLIERS[0] & ~POSITION_MASK | np.arange(
        n_seeds, dtype=np.uint64
    )
    n_covered = 1
    while step := min(n_covered, sampling.margin + 1 - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    last_window = np.append(
        np.flatnonzero(minimizers[:-1] != minimizers[1:]), len(minimizers) - 1
    )
    positions = (minimizers[last_window] & POSITION_MASK).astype(np.int64)

    fingerprints = np.zeros(len(positions), np.uint64)
    for word_offset in (
        *range(0, sampling.seed - word_size, word_size),
        sampling.seed - word_size,
    ):
        fingerprints = mix64(fingerprints + words[positions + word_offset])
    return (
        chunk_start + positions,
        fingerprints.view(np.int64),
        chunk_start + np.append(0, last_window[:-1] + 1),
        chunk_start + last_window,
    )
