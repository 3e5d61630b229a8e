"""Remove passages that occur more than once in a corpus, using exact byte-level matching.

Based on Lee et al., "Deduplicating training data makes language models better" (2022). Prefix doubling finds each
repeat from its first anchor to its last. Because repeats start and end between anchors, the exact boundaries are then
resolved by comparing the bytes around the tied suffixes near each boundary.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lakeloom.frames import union_all
from lakeloom.llm.arrays import get_data_buffer, sizes_to_offsets, mix64
from lakeloom.llm.documents import (
    DOC_KEY_COLUMNS,
    SPANS_TYPE,
    with_doc_key,
    merge_spans,
    null_to_empty,
    materialize_and_release_shuffle,
    sum_span_lengths,
    with_results,
)
from lakeloom.llm.suffix_ranks import (
    POSITION_COLUMNS,
    MinimizerConfig,
    find_long_repeated_prefixes,
    find_duplicate_seeds,
)
from lakeloom.operators.joins import lookup

BYTE_HASHES = mix64(mix64(np.arange(1, 257, dtype=np.uint64)))

# A rank is skewed if it has more seeds than a task can compare at once, or enough of the total to cause a straggler.
SEEDS_AT_ONCE = 1 << 15
SKEW_THRESHOLD = 1 / 128
# The seeds of a skewed rank are salted into buckets (the `lane` column) of about this size.
SEEDS_PER_LANE = 256
# Number of longer seeds that each seed of a skewed rank is split into.
BRANCHES = 5
# A row is either a repeated span (non-null `end`) or a seed that needs further comparison.
SEED_FIELDS = {
    "rank": "int64",
    "before": "int32",
    "after": "int32",
    "margins": "binary",
}
MATCH_SCHEMA = pa.schema(
    {"doc": "int64", "variant": "int32", "start": "int32", "end": "int32"} | SEED_FIELDS
)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that also occurs at another position.

    All occurrences are removed, within or across documents, including overlapping ones. Matches never cross document
    boundaries. Each input row is returned with `n_bytes`, `removed_spans` (maximal half-open byte ranges), `n_removed`,
    `kept_bytes` and `kept_text`. `kept_text` also drops partial characters left where a span splits a character.

    Null text is treated as empty and has a null `kept_text`. Duplicate rows count as repeats of each other; rows that
    only share an id, or have no id, are separate documents. Substrings are compared by 64-bit hashes of their parts,
    so a false positive requires a collision between two substrings that already match in another part. Empty input
    returns no rows.
    """
    if min_bytes < 3:
        raise ValueError("min_bytes must be at least 3")
    keyed_docs = with_doc_key(docs)
    text_bytes = null_to_empty("row.text").cast("binary")
    repeated_spans = find_repeated_spans(
        keyed_docs.select(*DOC_KEY_COLUMNS, text_bytes.alias("bytes")),
        MinimizerConfig(min_bytes),
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return with_results(
        keyed_docs.join(repeated_spans, DOC_KEY_COLUMNS, "left"),
        n_bytes=octet_length(text_bytes).cast("bigint"),
        removed_spans=spans,
        n_removed=sum_span_lengths(spans),
        kept_bytes=_remove_spans(text_bytes, _remove_spans_from_bytes, "binary"),
        kept_text=_remove_spans(col("row.text"), _remove_spans_from_text, "string"),
    )


def find_repeated_spans(texts: DataFrame, sampling: MinimizerConfig) -> DataFrame:
    """Return `DOC_KEY_COLUMNS` and `spans` for each text that contains a repeated window.

    `texts` must have `DOC_KEY_COLUMNS` and `bytes`.
    """
    seeds = find_duplicate_seeds(texts, sampling)
    core_spans = materialize_and_release_shuffle(
        merge_spans(find_long_repeated_prefixes(seeds, sampling)).select(
            *DOC_KEY_COLUMNS, inline("spans")
        ),
        "repeat-cores",
    )
    candidate_seeds = lookup(
        seeds, _find_unresolved_ranks(seeds, core_spans, sampling), "rank", "left_semi"
    )
    seed_set = collect_set(struct("start", "rank")).alias("seeds")
    seeds_by_doc = materialize_and_release_shuffle(
        candidate_seeds.groupBy(*DOC_KEY_COLUMNS).agg(seed_set), "contenders"
    )
    skewed_ranks = _find_skewed_ranks(seeds_by_doc.select(inline("seeds")))
    boundary_spans = _find_repeated_windows(
        _with_margins(seeds_by_doc, texts, sampling), skewed_ranks, sampling
    )
    return materialize_and_release_shuffle(
        merge_spans(core_spans.unionByName(boundary_spans)), "repeats"
    )


def _find_unresolved_ranks(
    seeds: DataFrame, core_spans: DataFrame, sampling: MinimizerConfig
) -> DataFrame:
    """Return the ranks of seeds that lie in a window not fully covered by `core_spans`."""
    seed_extents = seeds.selectExpr(
        *DOC_KEY_COLUMNS,
        "rank",
        f"start - {sampling.margin} AS start",
        f"start + {sampling.window} AS reach",
    )
    cumulative_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start", "reach")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        seed_extents.unionByName(core_spans, allowMissingColumns=True)
        .withColumn("covered", F.max("end").over(cumulative_window))
        .where("reach > coalesce(covered, 0)")
        .select("rank")
        .distinct()
    )


def _with_margins(
    seeds_by_doc: DataFrame, texts: DataFrame, sampling: MinimizerConfig
) -> DataFrame:
    """Return one row per seed with `margins`, the zero-padded bytes on both sides of it.

    `before` and `after` are the unpadded lengths of the two margins.
    """
    margin = sampling.margin
    seed_length = sampling.seed
    return (
        texts.join(seeds_by_doc, DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, "bytes", inline("seeds"))
        .withColumn("before", expr(f"least(start, {margin})"))
        .withColumn(
            "after", expr(f"least(length(bytes) - start - {seed_length}, {margin})")
        )
        .selectExpr(
            *POSITION_COLUMNS,
            "rank",
            "before",
            "after",
            f"concat(lpad(substr(bytes, start - before + 1, before), {margin}, x'00'),"
            f" rpad(substr(bytes, start + {seed_length} + 1, after), {margin}, x'00')) AS margins",
        )
    )


def _find_skewed_ranks(seeds: DataFrame) -> DataFrame:
    """Return the skewed ranks and the number of salt buckets (`lanes`) each needs. The result is always small."""
    rank_counts = materialize_and_release_shuffle(
        seeds.groupBy("rank").count(), "rank-sizes"
    )
    total_seeds = rank_counts.agg(F.sum("count")).first()[0] or 0
    threshold = min(
        SEEDS_AT_ONCE, max(SEEDS_PER_LANE, int(total_seeds * SKEW_THRESHOLD))
    )
    return rank_counts.where(f"count > {threshold}").selectExpr(
        "rank", f"ceil(count / {SEEDS_PER_LANE}) AS lanes"
    )


def _find_repeated_windows(
    seeds: DataFrame, skewed_ranks: DataFrame, sampling: MinimizerConfig
) -> DataFrame:
    """Return `POSITION_COLUMNS` and `end` for the windows shared by two seeds of the same rank.

    A non-skewed rank is resolved in one pass by comparing all its seeds. Seeds of `skewed_ranks` are only compared
    within their salt bucket, so the distinct ones are extended and compared again until their ranks are no longer
    skewed or they span a full window.
    """
    span_dfs, margin = [], sampling.margin
    while True:
        matches = materialize_and_release_shuffle(
            _compare_seeds(seeds, skewed_ranks, sampling.window, margin), "fringes"
        )
        span_dfs.append(
            matches.where("end IS NOT NULL").select(*POSITION_COLUMNS, "end")
        )
        if skewed_ranks.isEmpty():
            return union_all(span_dfs)
        seeds = _extend_seeds(matches.where("end IS NULL"), margin, margin // BRANCHES)
        margin = margin // BRANCHES
        if not margin:
            break
        skewed_ranks = _find_skewed_ranks(seeds)
    duplicate_seeds = lookup(
        seeds, seeds.groupBy("rank").count().where("count > 1"), "rank", "left_semi"
    )
    return union_all(
        [
            *span_dfs,
            duplicate_seeds.selectExpr(
                *POSITION_COLUMNS, f"start + {sampling.window} AS end"
            ),
        ]
    )


def _compare_seeds(
    seeds: DataFrame, skewed_ranks: DataFrame, window: int, margin: int
) -> DataFrame:
    """Compare seeds within each (`rank`, `lane`) group and return `MATCH_SCHEMA` rows.

    Non-skewed ranks always use salt 0. Sorting by margin hash groups equal margins together.
    """
    salt = coalesce(1 + pmod(xxhash64(*POSITION_COLUMNS), "lanes"), lit(0))
    salted_seeds = seeds.join(broadcast(skewed_ranks), "rank", "left").withColumns(
        {"lane": salt, "likeness": F.hash("margins")}
    )
    partitioned_seeds = salted_seeds.drop("lanes").repartition("rank", "lane")
    sorted_seeds = partitioned_seeds.sortWithinPartitions(
        "rank", "lane", "likeness", *POSITION_COLUMNS
    )
    return sorted_seeds.mapInArrow(
        partial(_compare_margins, window, margin), from_arrow_schema(MATCH_SCHEMA)
    )


def _extend_seeds(seeds: DataFrame, margin: int, new_margin: int) -> DataFrame:
    """Split each seed's windows among longer seeds whose margins are only `new_margin` bytes long."""
    extension = margin - new_margin
    return (
        seeds.withColumn(
            "leftwards", explode(lit([*range(0, extension, new_margin + 1), extension]))
        )
        .withColumn("rightwards", extension - col("leftwards"))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "start - leftwards AS start",
            f"xxhash64(rank, leftwards, substr(margins, {margin + 1} - leftwards, {extension})) AS rank",
            f"least(before - leftwards, {new_margin}) AS before",
            f"least(after - rightwards, {new_margin}) AS after",
            f"concat(substr(margins, rightwards + 1, {new_margin}),"
            f" substr(margins, rightwards + {margin + 1}, {new_margin})) AS margins",
        )
        .where(f"before + after >= {new_margin}")
    )


def _compare_margins(
    window: int, margin: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare seed margins and yield the repeated spans and the unresolved seeds of skewed ranks.

    The matrices have one row per window shift, starting with the leftmost, and one column per distinct seed.
    """
    shifts = np.arange(margin + 1)[:, None]
    for batch in _align_batches_to_groups(batches):
        field_changed = [
            pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
            for name in SEED_FIELDS
        ]
        group_ids = sizes_to_offsets(np.any(field_changed, axis=0))
        group_sizes = np.bincount(group_ids)
        distinct_seeds = batch.take(sizes_to_offsets(group_sizes)[:-1])
        ranks = distinct_seeds["rank"].to_numpy()
        in_bounds = (shifts >= margin - distinct_seeds["before"].to_numpy()) & (
            shifts <= distinct_seeds["after"].to_numpy()
        )
        hashes = _hash_windows(
            get_data_buffer(distinct_seeds["margins"]).reshape(len(ranks), -1), ranks
        )
        is_repeated = in_bounds & (
            (group_sizes > 1)
            | _flag_duplicate_hashes(
                np.where(in_bounds, hashes, np.arange(len(ranks))), ranks
            )
        )

        # All windows around a seed overlap, so the repeated ones form a single span.
        seed_indices = np.flatnonzero(is_repeated.any(axis=0)[group_ids])
        first_shift = is_repeated.argmax(axis=0)[group_ids[seed_indices]]
        last_shift = margin - is_repeated[::-1].argmax(axis=0)[group_ids[seed_indices]]
        leftmost_start = batch["start"].to_numpy()[seed_indices] - margin
        bounds = {
            "start": leftmost_start + first_shift,
            "end": leftmost_start + last_shift + window,
        }
        yield from _build_match_batches(
            {column: batch[column].take(seed_indices) for column in DOC_KEY_COLUMNS}
            | bounds
        )

        unresolved_seeds = distinct_seeds.filter(distinct_seeds["lane"].to_numpy() > 0)
        yield from _build_match_batches(
            {
                column: unresolved_seeds[column]
                for column in (*POSITION_COLUMNS, *SEED_FIELDS)
            }
        )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted seeds so that no (`rank`, `lane`) group is split across batches."""
    buffer = []
    for batch in map(_cap_duplicate_seeds, filter(len, batches)):
        ranks = batch["rank"].to_numpy()
        salts = batch["lane"].to_numpy()
        last_group_start = int(((ranks == ranks[-1]) & (salts == salts[-1])).argmax())
        continues_group = not buffer or (
            buffer[-1]["rank"][0].as_py(),
            buffer[-1]["lane"][0].as_py(),
        ) == (ranks[0], salts[0])
        if last_group_start or not continues_group:
            yield from pa.Table.from_batches(
                [*buffer, batch[:last_group_start]]
            ).combine_chunks().to_batches()
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _cap_duplicate_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two copies of each seed, which is enough to detect the repeat.

    Duplicate rows have seeds at identical positions, so their copies all land in the same salt bucket.
    """
    columns = [batch[name].to_numpy() for name in (*POSITION_COLUMNS, "rank")]
    keep_mask = np.ones(len(batch), bool)
    keep_mask[2:] = np.any([column[2:] != column[:-2] for column in columns], axis=0)
    return batch.filter(keep_mask)


def _hash_windows(margins: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hash each window by summing the hash of its rank and a position-dependent hash of each margin byte it covers."""
    margin = margins.shape[1] // 2
    prefix_sums = np.zeros((2 * margin + 1, len(ranks)), np.uint64)
    for position, byte_values in enumerate(np.ascontiguousarray(margins.T)):
        prefix_sums[position + 1] = prefix_sums[position] + mix64(
            BYTE_HASHES + position
        ).take(byte_values)
    return (
        prefix_sums[margin:]
        - prefix_sums[: margin + 1]
        + mix64(ranks.astype(np.uint64))
    ).view(np.int64)


def _flag_duplicate_hashes(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within the same row and rank."""
    order = hashes.argsort(axis=1)
    equals_previous = (np.diff(np.take_along_axis(hashes, order, axis=1)) == 0) & (
        np.diff(ranks[order]) == 0
    )
    equals_previous = np.pad(equals_previous, ((0, 0), (1, 1)))
    is_duplicate = np.empty(hashes.shape, bool)
    np.put_along_axis(
        is_duplicate, order, equals_previous[:, :-1] | equals_previous[:, 1:], axis=1
    )
    return is_duplicate


def _build_match_batches(columns: dict) -> list[pa.RecordBatch]:
    """Build `MATCH_SCHEMA` batches from `columns`, filling missing columns with nulls."""
    table = pa.table(columns).cast(pa.schema(map(MATCH_SCHEMA.field, columns)))
    return (
        pa.concat_tables([MATCH_SCHEMA.empty_table(), table], promote_options="default")
        .combine_chunks()
        .to_batches()
    )


def _remove_spans(
    text: Column, remove_fn: Callable[[pa.Array, pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply `remove_fn` as an Arrow UDF, sending to Python only the texts it may change."""
    udf_input = when(
        isnotnull("spans") | ~is_valid_utf8(text.cast("string")), text.cast("binary")
    )
    return coalesce(
        arrow_udf(remove_fn, data_type)(udf_input, "spans"), text.cast(data_type)
    )


def _iter_remaining_segments(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    """Yield the byte segments outside the spans of each text, or None for a null text."""
    for text_bytes, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(
                span[field]
                for span in removed_spans or ()
                for field in ("start", "end")
            ),
            None,
        ]
        yield (
            None
            if text_bytes is None
            else [
                text_bytes[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ]
        )


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (
            segments and b"".join(segments)
            for segments in _iter_remaining_segments(texts, spans)
        ),
        pa.binary(),
        size=len(texts),
    )


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = (
        segments and "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_remaining_segments(texts, spans)
    )
    return pa.array(cleaned_texts, pa.string(), size=len(texts))
