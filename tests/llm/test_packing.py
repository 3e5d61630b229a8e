"""Tests for optimal length bucketing and for packing each token into exactly one batch."""

import os
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeloom.llm.packing import find_optimal_bucket_bounds, pack_into_batches
from lakeloom.llm.subwords import load_subword_tokenizer
from tests.compare import to_multiset
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table, with_edge_case_rows


def count_padded_tokens(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_bounds_minimize_padding(histogram, max_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        (*inner_bounds, max_length)
        for size in range(max_buckets)
        for inner_bounds in combinations(shorter_lengths, size)
    )
    bounds = find_optimal_bucket_bounds(histogram, max_buckets)
    assert len(bounds) <= max_buckets
    assert count_padded_tokens(histogram, bounds) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_packing_fills_batches_and_preserves_text(spark):
    texts = (
        [generate_text(n_words, n_words) for n_words in range(1, 70)]
        + [generate_text(0, 5)] * 60
        + [f"\n {generate_text('long', 3000)}\t"]
    )
    rows = with_edge_case_rows(texts)
    packed = pack_into_batches(
        table(spark, rows), max_length=32, buckets=4, batch_tokens=128
    ).collect()

    assert sum(row.n_tokens for row in packed) == sum(
        len(plain.words(text)) + 1 for _, text in rows
    )
    unique_ids = {
        doc_id
        for doc_id, count in Counter(doc_id for doc_id, _ in rows).items()
        if count == 1
    }
    reconstructed = defaultdict(str)
    for row in sorted(
        (row for row in packed if row.doc_id in unique_ids), key=lambda row: row.piece
    ):
        reconstructed[row.doc_id] += row.text
    assert to_multiset(reconstructed.items()) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows if doc_id in unique_ids
    )

    histogram = Counter(row.n_tokens for row in packed)
    assert sum(row.padded_length for row in packed) == count_padded_tokens(
        histogram, find_optimal_bucket_bounds(histogram, 4)
    )
    slots_by_batch = defaultdict(list)
    for row in packed:
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots)))
        assert (
            len(slots) == 128 // length
            if (batch_id + 1, length) in slots_by_batch
            else len(slots) <= 128 // length
        )


def test_subword_tokens_match_tokenizer_count_and_reconstruct_text(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs_df = table(spark, enumerate([generate_text(0, 200), *EDGE_CASE_TEXTS[1:]]))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for text, tokens in docs_df.select(
        "text", load_subword_tokenizer(tokenizer_path)(docs_df.text)
    ).collect():
        assert ("".join(tokens), len(tokens)) == (
            text,
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
