"""Build training batches with minimal padding, using length buckets chosen by dynamic programming.

Every sequence in a batch is padded to its bucket's upper bound, so a model sees only a few input shapes. The bounds
are optimal for the sequence length histogram, which has at most `max_length` rows regardless of corpus size.
"""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    size,
    struct,
    when,
    xxhash64,
)

from lakeloom.frames import create_local_df
from lakeloom.llm.arrays import sizes_to_offsets
from lakeloom.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_doc_key,
    null_to_empty,
    materialize_and_release_shuffle,
    extract_words,
)
from lakeloom.operators.ordering import with_row_number

PLACEMENT_COLUMNS = (
    "batch_id",
    "slot",
    "bucket",
    "padded_length",
    "piece",
    "first_token",
    "n_tokens",
)


def spaced_words(text: Column) -> Column:
    """Split text into words, keeping surrounding whitespace so that concatenating them restores the text."""
    return extract_words(
        text, rf"(?:\A{WHITESPACE_PATTERN}++)?{WORD_PATTERN}{WHITESPACE_PATTERN}*"
    )


def pack_into_batches(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65536,
    tokenize: Callable[[Column], Column] = spaced_words,
) -> DataFrame:
    """Return one row per training sequence with `doc_id`, `PLACEMENT_COLUMNS` and `text`.

    `tokenize` must return an array of tokens that concatenate back to the text. Each document gets one end token and
    is split into chunks of up to `max_length` tokens, so nothing is truncated. A batch holds as many padded sequences
    from one bucket as fit in `batch_tokens`; only a bucket's last batch may be partial. Batches and their slots are
    numbered consecutively from 0 and filled in a deterministic pseudo-random order.

    Text that is null or has no words yields a sequence with only the end token. Duplicate rows get separate slots.
    Other input columns are dropped, and empty input produces no batches.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "a batch must hold a sequence of max_length, and there must be a bucket"
        )
    keyed_docs = with_doc_key(docs.select("doc_id", "text"))
    lengths = keyed_docs.groupBy(
        *DOC_KEY_COLUMNS,
        (size(tokenize(null_to_empty("row.text"))) + 1).alias("length"),
    ).count()
    sequences = _split_into_sequences(
        materialize_and_release_shuffle(lengths, "lengths"), max_length
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    schema = (
        "n_tokens int, bucket int, padded_length int, capacity int, first_batch bigint"
    )
    layout = create_local_df(
        docs.sparkSession, _plan_batch_layout(histogram, buckets, batch_tokens), schema
    )
    sequence_key = [*DOC_KEY_COLUMNS, "copy", "piece"]
    bucketed = sequences.join(broadcast(layout), "n_tokens").withColumn(
        "draw", xxhash64(*sequence_key)
    )
    placements = with_row_number(
        bucketed, ["bucket"], ["draw", *sequence_key], "position"
    ).withColumns(
        {
            "batch_id": expr("first_batch + (position - 1) DIV capacity"),
            "slot": expr("CAST((position - 1) % capacity AS int)"),
        }
    )
    return _with_texts(placements, keyed_docs, tokenize)


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    return (
        lengths.selectExpr(
            *DOC_KEY_COLUMNS,
            "length",
            "explode(sequence(1, CAST(count AS int))) AS copy",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(0, length - 1, {max_length})) AS (piece, first_token)",
        )
        .withColumn("n_tokens", expr(f"least(length - first_token, {max_length})"))
        .drop("length")
    )


def _with_texts(
    placements: DataFrame, keyed_docs: DataFrame, tokenize: Callable[[Column], Column]
) -> DataFrame:
    """Join each sequence to its text. Texts are shuffled once, and only multi-chunk documents are re-tokenized."""
    chunks = materialize_and_release_shuffle(
        placements.groupBy(*DOC_KEY_COLUMNS, "copy").agg(
            collect_list(struct(*PLACEMENT_COLUMNS)).alias("pieces")
        ),
        "pieces",
    )
    text = null_to_empty("row.text")
    chunk_text = array_join(F.slice("tokens", col("first_token") + 1, "n_tokens"), "")
    return (
        keyed_docs.dropDuplicates(DOC_KEY_COLUMNS)
        .join(chunks, DOC_KEY_COLUMNS)
        .withColumn("tokens", when(size("pieces") > 1, tokenize(text)))
        .select("row", "tokens", inline("pieces"))
        .select(
            "row.doc_id", *PLACEMENT_COLUMNS, coalesce(chunk_text, text).alias("text")
        )
    )


def _plan_batch_layout(
    histogram: Mapping[int, int], buckets: int, batch_tokens: int
) -> list[tuple[int, ...]]:
    """Return (length, bucket, padded length, batch size, bucket's first batch id) for each sequence length."""
    layout, lower_bound, first_batch = [], 0, 0
    for bucket, upper_bound in enumerate(
        find_optimal_bucket_bounds(histogram, buckets)
    ):
        lengths = [
            length for length in histogram if lower_bound < length <= upper_bound
        ]
        capacity = batch_tokens // upper_bound
        layout += [
            (length, bucket, upper_bound, capacity, first_batch) for length in lengths
        ]
        lower_bound, first_batch = (
            upper_bound,
            first_batch + (sum(map(histogram.get, lengths)) + capacity - 1) // capacity,
        )
    return layout


def find_optimal_bucket_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending upper bounds that minimize total padding for the length histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    prefix_counts = sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    # cost[end] is the minimum token count, including padding, for the `end` shortest lengths.
    cost = prefix_counts * np.concatenate(([0], lengths))
    backpointers = [np.zeros_like(cost)]
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, best_starts = _compute_next_bucket_costs(cost, lengths, prefix_counts)
        backpointers.append(best_starts)

    bounds, end = [], len(lengths)
    while end:
        bounds.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return bounds[::-1]


def _compute_next_bucket_costs(
    cost: np.ndarray, lengths: np.ndarray, prefix_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum costs with one more bucket appended, and that bucket's optimal start for each end.

    Uses divide-and-conquer optimization: the optimal start is non-decreasing in `end`, so each midpoint splits the search.
    """
    next_cost = np.zeros_like(cost)
    best_starts = np.zeros_like(cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        low, high, min_start, max_start = stack.pop()
        if low <= high:
            end = (low + high) // 2
            candidates = slice(min_start, min(max_start, end - 1) + 1)
            totals = (
                cost[candidates]
                + (prefix_counts[end] - prefix_counts[candidates]) * lengths[end - 1]
            )
            next_cost[end], best_starts[end] = totals.min(), min_start + totals.argmin()
            stack += [
                (low, end - 1, min_start, best_starts[end]),
                (end + 1, high, best_starts[end], max_start),
            ]
    return next_cost, best_starts
