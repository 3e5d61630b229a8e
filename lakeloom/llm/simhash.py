"""Group near-duplicate documents whose SimHash fingerprints are within a Hamming radius.

Fingerprints follow Charikar (2002) and are bucketed as in Manku et al., "Detecting near-duplicates for web crawling"
(2007): if the bits are split into more than `radius` blocks, two close fingerprints match on all but at most `radius`
blocks. Each bucket is searched with a bit-sliced comparison. No matching pair is missed, regardless of bucket size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from lakeloom.frames import create_local_df, union_all
from lakeloom.llm.arrays import iter_batch_slices
from lakeloom.llm.bit_slices import unpack_bits, find_pairs_within_radius
from lakeloom.llm.documents import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    null_to_empty,
    materialize_and_release_shuffle,
    with_results,
)
from lakeloom.operators.components import connected_components
from lakeloom.operators.joins import lookup

SHINGLE_SEED = 42
BUCKET_COLUMNS = ["mask", "masked"]
HASH_BATCH_SIZE = 1 << 15
MEMBER_BATCH_SIZE = 1 << 12


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Return each row with its 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `radius` bits. A bit is set if it is set in more than half the
    XXH64 hashes of the text's shingles, after ASCII lowercasing. A text shorter than a shingle is a single shingle.
    Null texts and texts with no words have fingerprint zero and are matched like any other. `component_id` is null
    only if every id in the group is null. Buckets larger than `bucket_size` are split further, which does not affect
    the result. Duplicate rows are preserved, and empty input returns no rows.
    """
    keyed_docs = with_doc_key(docs)
    groups = _assign_groups(keyed_docs, shingle_words, radius, bucket_size)
    return with_results(
        keyed_docs.join(groups, DOC_KEY_COLUMNS),
        fingerprint=col("fingerprint"),
        component_id=col("first.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each group from `find_near_duplicate_groups`."""
    keyed_docs = with_doc_key(docs)
    groups = _assign_groups(keyed_docs, shingle_words, radius, bucket_size)
    representatives = groups.filter("doc = first.doc AND variant = first.variant")
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(xxhash64(to_json("row")))
    )
    return with_results(
        keyed_docs.join(representatives, DOC_KEY_COLUMNS, "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )


def _assign_groups(
    keyed_docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return the `fingerprint` and group representative (`first`) for each document key.

    Fingerprints are deduplicated so that each is searched only once.
    """
    fingerprint_udf = arrow_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )
    doc_fingerprints = keyed_docs.select(
        *DOC_KEY_COLUMNS,
        "row.doc_id",
        fingerprint_udf(null_to_empty("row.text").cast("binary")).alias("fingerprint"),
    )
    doc_fingerprints = materialize_and_release_shuffle(
        doc_fingerprints.distinct(), "fingerprints"
    )

    distinct_fingerprints = materialize_and_release_shuffle(
        doc_fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    edges = materialize_and_release_shuffle(
        find_hamming_edges(distinct_fingerprints, radius, bucket_size), "links"
    )
    components = connected_components(distinct_fingerprints.toDF("vertex"), edges).toDF(
        "fingerprint", "component"
    )
    members = materialize_and_release_shuffle(
        lookup(doc_fingerprints, components, "fingerprint"), "members"
    )
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", *DOC_KEY_COLUMNS)
    ).alias("first")
    return materialize_and_release_shuffle(
        lookup(members, members.groupBy("component").agg(representative), "component"),
        "groups",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        np.fromiter(
            (
                _compute_bitwise_majority(_hash_shingles(text.as_py(), shingle_words))
                for text in texts
            ),
            np.int64,
        )
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash each word shingle of `text`. Lowercasing and splitting are ASCII-only because the input is bytes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )


def _compute_bitwise_majority(hashes: np.ndarray) -> np.int64:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + HASH_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (`src`, `dst`) connecting exactly the distinct fingerprints reachable by steps within `radius`.

    A bucket contains the fingerprints that match on the bits of a mask. Oversized buckets are split by applying the
    same pigeonhole argument to their remaining bits. Each bucket emits a spanning forest, so it never produces more
    edges than it has members.
    """
    if not 0 <= radius < 16 or bucket_size < 2 ** (radius + 1):
        raise ValueError(
            "radius must be from 0 to 15, and bucket_size at least 2 ** (radius + 1)"
        )
    members_to_split = fingerprints.withColumn("mask", lit(0).cast("bigint"))
    masks = [0]
    n_matching_blocks = 2
    bucket_dfs = []
    while masks:
        members = _split_buckets(members_to_split, masks, radius, n_matching_blocks)
        bucket_counts = materialize_and_release_shuffle(
            members.groupBy(*BUCKET_COLUMNS).count().filter("count > 1"), "bucket-sizes"
        )
        is_oversized = col("count") > bucket_size
        members_within_limit = lookup(
            members, bucket_counts.filter(~is_oversized), BUCKET_COLUMNS, "left_semi"
        )
        bucket_dfs.append(
            members_within_limit.groupBy(*BUCKET_COLUMNS).agg(
                sort_array(collect_list("fingerprint")).alias("members")
            )
        )
        masks = [
            row.mask
            for row in bucket_counts.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        n_matching_blocks = 1
        if masks:
            members_to_split = lookup(
                members, bucket_counts.filter(is_oversized), BUCKET_COLUMNS, "left_semi"
            ).select("fingerprint", "mask")
            members_to_split = materialize_and_release_shuffle(
                members_to_split, "crowded-buckets"
            )
    return (
        union_all(bucket_dfs)
        .mapInArrow(
            partial(_iter_spanning_forest_edges, radius), "src bigint, dst bigint"
        )
        .distinct()
    )


def _split_buckets(
    members: DataFrame, masks: list[int], radius: int, n_matching_blocks: int
) -> DataFrame:
    """Assign each member to one sub-bucket per combination of bit blocks on which a near duplicate may match."""
    mask_pairs = []
    for mask in masks:
        unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
        block_masks = [
            sum(1 << int(bit) for bit in block)
            for block in np.array_split(unmasked_bits, radius + n_matching_blocks)
        ]
        mask_pairs += [
            (mask, _to_signed_int64(mask | sum(selected_blocks)))
            for selected_blocks in combinations(block_masks, n_matching_blocks)
        ]
    select_exprs = "fingerprint", "narrower AS mask", "fingerprint & narrower AS masked"
    if len(masks) == 1:
        child_masks = lit([child_mask for _, child_mask in mask_pairs]).cast(
            "array<bigint>"
        )
        return members.withColumn("narrower", explode(child_masks)).selectExpr(
            *select_exprs
        )
    child_masks = create_local_df(
        members.sparkSession, mask_pairs, "mask bigint, narrower bigint"
    )
    # Deduplicate because different parent masks can produce the same child mask.
    return lookup(members, child_masks, "mask").selectExpr(*select_exprs).distinct()


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _iter_spanning_forest_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for batch_slice in iter_batch_slices(sizes, MEMBER_BATCH_SIZE):
            members = batch["members"][batch_slice].flatten().to_numpy()
            roots = members[
                _find_component_roots(
                    len(members),
                    *find_pairs_within_radius(
                        members.view(np.uint64), sizes[batch_slice], radius
                    ),
                )
            ]
            yield pa.record_batch({"src": roots, "dst": members}).filter(
                roots != members
            )


def _find_component_roots(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each vertex's connected component, using tree hooking and pointer jumping."""
    roots = np.arange(n_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
