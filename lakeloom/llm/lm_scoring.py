"""Train an n-gram language model on a full corpus and score texts by their probability under it.

The model grows with the corpus, so it is sharded by n-gram hash and never collected on one node. For scoring, each
block of documents looks up its distinct n-grams in the shards, then builds and traverses the reachable part of the
automaton. Lookups are deduplicated per block to limit skew: even a hot key adds only one entry per block to its shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from lakeloom.frames import union_all
from lakeloom.llm.arrays import byte_lengths, iter_batch_slices, sorted_distinct
from lakeloom.llm.backoff_automaton import (
    EMPTY_HISTORY,
    NGRAM_DTYPE,
    iter_ngrams,
    score_texts,
    build_token_stream,
)
from lakeloom.llm.documents import (
    null_to_empty,
    materialize_and_release_shuffle,
    stored_meanwhile,
)
from lakeloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    pack_shuffle_blocks,
    unpack_shuffle_blocks,
)

NGRAM_COUNT_DTYPE = np.dtype([("key", "<u8"), ("history", "<u8"), ("count", "<u4")])
SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class ResourceLimits:
    """Memory and disk usage limits. These do not affect results.

    A task processes `block_bytes` of text at a time, and the model has one shard per `block_bytes` of training text.
    The job runs in `waves` sequential passes, only one of which has shuffle files on disk at any time.
    """

    block_bytes: int = 2 << 20
    waves: int = 4

    def blocks(self, docs: DataFrame) -> int:
        return (
            1
            + (docs.agg(F.sum(octet_length(null_to_empty("text")) + 8)).first()[0] or 0)
            // self.block_bytes
        )


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model. `shards` holds a block of `NGRAM_DTYPE` entries for each of `n_shards` equal key ranges."""

    shards: DataFrame
    n_shards: int
    order: int
    discount: float


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 2,
    discount: float = 0.75,
    sizing: ResourceLimits = ResourceLimits(),
) -> NgramModel:
    """Train an n-gram model on `text`, tokenized into ASCII-lowercased words followed by an end token.

    All unigrams are kept. A higher-order n-gram becomes an arc if it occurs at least `min_count` times; otherwise it is
    pruned and its probability mass goes to the failure arc. Null text is treated as empty, and duplicate rows all count.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError("order must be positive, and discount between 0 and 1")
    texts = docs.select(null_to_empty("text").alias("text"))
    n_shards = sizing.blocks(docs)
    n_waves = min(sizing.waves, n_shards)

    def compute_partial_counts(wave: int) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in iter_batch_slices(
                    byte_lengths(batch["text"]), sizing.block_bytes
                ):
                    counts = _count_ngrams(batch["text"][block], order, wave, n_waves)
                    yield from pack_shuffle_blocks(
                        counts, _get_range_partition(counts["key"], n_shards)
                    ).to_batches()

        return texts.mapInArrow(count_partition, SHUFFLE_BLOCK_SCHEMA)

    def aggregate_counts(shuffle_blocks: pa.Table) -> pa.Table:
        entries = _build_ngram_entries(
            unpack_shuffle_blocks(shuffle_blocks, NGRAM_COUNT_DTYPE), min_count
        )
        return pack_shuffle_blocks(
            entries, _get_range_partition(entries["key"], n_shards)
        )

    def merge_entries(shuffle_blocks: pa.Table) -> pa.Table:
        entries = _sum_by_key(unpack_shuffle_blocks(shuffle_blocks, NGRAM_DTYPE))
        return pack_shuffle_blocks(
            entries, _get_range_partition(entries["key"], n_shards)
        )

    wave_counts = [
        compute_partial_counts(wave)
        .groupBy("address")
        .applyInArrow(aggregate_counts, SHUFFLE_BLOCK_SCHEMA)
        for wave in range(n_waves)
    ]
    with stored_meanwhile(wave_counts, "ngrams") as shuffle_blocks:
        shards = materialize_and_release_shuffle(
            shuffle_blocks.groupBy("address").applyInArrow(
                merge_entries, SHUFFLE_BLOCK_SCHEMA
            ),
            "ngram-model",
        )
    return NgramModel(shards, n_shards, order, discount)


def score_documents(
    docs: DataFrame, model: NgramModel, sizing: ResourceLimits = ResourceLimits()
) -> DataFrame:
    """Return one `SCORE_SCHEMA` row per input row, including null and duplicate ids. Other columns are dropped.

    `score` is the log10 probability of the full text including its end token, and `base_score` is the same under a
    unigram model with add-one smoothing. `n_known` counts in-vocabulary tokens. Null text is treated as empty, so it
    has one token. A model trained on an empty corpus scores every text as 0.
    """
    n_blocks = sizing.blocks(docs)
    n_waves = min(sizing.waves, n_blocks)
    block_id = (
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block")
    )
    texts = docs.select(
        block_id, col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return union_all(
        materialize_and_release_shuffle(
            _score_blocks(texts.where(col("block") % n_waves == wave), model), "scores"
        )
        for wave in range(n_waves)
    )


def _score_blocks(texts: DataFrame, model: NgramModel) -> DataFrame:
    n_shards = model.n_shards
    order = model.order
    discount = model.discount

    def build_requests(block: pa.Table) -> pa.Table:
        stream, _ = build_token_stream(block["text"].combine_chunks())
        keys_by_order = (
            keys[is_valid] for _, keys, is_valid in iter_ngrams(stream, order)
        )
        lookup_keys = sorted_distinct(np.concatenate([[EMPTY_HISTORY], *keys_by_order]))
        return pack_shuffle_blocks(
            lookup_keys,
            _get_range_partition(lookup_keys, n_shards),
            sender=block["block"][0].as_py(),
        )

    def lookup_ngrams(requests: pa.Table, shard: pa.Table) -> pa.Table:
        entries = unpack_shuffle_blocks(shard, NGRAM_DTYPE)
        lookup_keys = unpack_shuffle_blocks(requests, np.dtype("<u8"))
        senders = np.repeat(
            requests["sender"].to_numpy(),
            byte_lengths(requests["entries"]) // lookup_keys.itemsize,
        )
        entry_indices = pd.Index(entries["key"].copy()).get_indexer(lookup_keys)
        matched = np.flatnonzero(entry_indices >= 0)
        return pack_shuffle_blocks(
            entries.take(entry_indices[matched]), senders[matched]
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        scores = score_texts(
            block["text"].combine_chunks(),
            unpack_shuffle_blocks(responses, NGRAM_DTYPE),
            order,
            discount,
        )
        return pa.table({"doc_id": block["doc_id"], **scores})

    blocks = texts.groupBy("block")
    requests = blocks.applyInArrow(build_requests, SHUFFLE_BLOCK_SCHEMA).groupBy(
        "address"
    )
    responses = requests.cogroup(model.shards.groupBy("address")).applyInArrow(
        lookup_ngrams, SHUFFLE_BLOCK_SCHEMA
    )
    return blocks.cogroup(responses.groupBy("address")).applyInArrow(
        score_block, SCORE_SCHEMA
    )


def _get_range_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return each key's partition id, splitting the key space into `n_partitions` equal ranges."""
    return (keys >> 32) * n_partitions >> 32


def _count_ngrams(texts: pa.Array, order: int, wave: int, n_waves: int) -> np.ndarray:
    """Count the n-grams in `texts` that fall in this wave's key range."""
    counts_by_order = []
    for histories, keys, is_valid in iter_ngrams(build_token_stream(texts)[0], order):
        wave_indices = np.flatnonzero(
            is_valid & (_get_range_partition(keys, n_waves) == wave)
        )
        codes, unique_keys = pd.factorize(keys[wave_indices])
        counts = np.empty(len(unique_keys), NGRAM_COUNT_DTYPE)
        counts["key"], counts["count"] = unique_keys, np.bincount(codes)
        counts["history"][codes] = histories[wave_indices]
        counts_by_order.append(counts.view(np.uint8))
    return np.concatenate(counts_by_order).view(NGRAM_COUNT_DTYPE)


def _build_ngram_entries(partial_counts: np.ndarray, min_count: int) -> np.ndarray:
    """Sum partial counts, prune rare n-grams, and return the remaining counts with follower totals per history."""
    codes, keys = pd.factorize(partial_counts["key"])
    counts = np.bincount(codes, partial_counts["count"])
    histories = np.empty_like(keys)
    histories[codes] = partial_counts["history"]
    keep_mask = (counts >= min_count) | (histories == EMPTY_HISTORY)
    arcs, history_stats = entries = np.zeros((2, keep_mask.sum()), NGRAM_DTYPE)
    arcs["key"], arcs["count"] = keys[keep_mask], counts[keep_mask]
    history_stats["key"], history_stats["followers"], history_stats["followed"] = (
        histories[keep_mask],
        1,
        counts[keep_mask],
    )
    return _sum_by_key(entries.ravel())


def _sum_by_key(entries: np.ndarray) -> np.ndarray:
    codes, keys = pd.factorize(entries["key"])
    totals = np.empty(len(keys), NGRAM_DTYPE)
    totals["key"] = keys
    for field in NGRAM_DTYPE.names[1:]:
        totals[field] = np.bincount(codes, entries[field])
    return totals
