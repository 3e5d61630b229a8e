"""Tests for SimHash grouping and bit-sliced comparison against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.frames import create_local_df
from lakeloom.llm.bit_slices import find_pairs_within_radius
from lakeloom.llm.queries import simhash_components
from lakeloom.llm.simhash import find_hamming_edges, find_near_duplicate_groups
from tests.compare import to_multiset, physical_plan, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    check_and_collect,
    generate_text,
    read_sample_rows,
    table,
    with_edge_case_rows,
)


def generate_fingerprint_cluster(rng, size, max_bit_flips):
    """Generate fingerprints within Hamming distance `max_bit_flips` of a random 64-bit centre."""
    centre = rng.getrandbits(64)
    return [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(size)
    ]


def expected_groups(rows):
    fingerprints = [plain.simhash(text) for _, text in rows]
    components = plain.hamming_components(fingerprints, 3)
    docs_with_ids = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in docs_with_ids
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(1, 140), min_size=1, max_size=4),
    st.integers(0, 9),
    st.integers(),
)
def test_bit_slices_find_exactly_the_pairs_within_radius_per_bucket(
    sizes, radius, seed
):
    fingerprints = generate_fingerprint_cluster(
        random.Random(seed), sum(sizes), radius + 1
    )
    buckets = np.repeat(range(len(sizes)), sizes)
    expected = [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if buckets[i] == buckets[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                *find_pairs_within_radius(
                    np.array(fingerprints, np.uint64), np.array(sizes), radius
                )
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    fingerprints = {
        value - 2**63
        for value in (
            *generate_fingerprint_cluster(rng, 500, 5),
            *generate_fingerprint_cluster(rng, 40, 3),
        )
    }
    edges_df = find_hamming_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"),
        radius=3,
        bucket_size=100,
    )
    assert plain.components(
        fingerprints, edges_df.collect()
    ) == plain.hamming_components(fingerprints, 3)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop")
        if operator in physical_plan(edges_df)
    ]


def test_groups_near_duplicates_and_edge_case_rows(spark):
    original = generate_text(0, 400)
    variants = [f"{original} {generate_text(seed, seed)}" for seed in range(1, 12)]
    rows = with_edge_case_rows(
        [
            original,
            original.encode().upper().decode(),
            *variants,
            generate_text("very long", 40_000),
            "a b c d",
        ]
    )
    actual = check_and_collect(find_near_duplicate_groups(table(spark, rows)))
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(expected_groups(rows))


def test_components_match_reference_on_sample_documents(spark, sample_dir):
    expected = expected_groups(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_sample_rows(sample_dir, "documents")
        ]
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert collect_rows(simhash_components(spark, sample_dir)) == to_multiset(
        expected_hex
    )
