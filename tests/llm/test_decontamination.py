"""Tests for benchmark contamination detection, validated against a brute-force n-gram search."""

import hashlib
import re

import pytest

from lakeloom.llm.decontamination import MatchConfig, find_contamination
from lakeloom.llm.queries import benchmark_contamination
from tests.compare import to_multiset, physical_plan, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    check_and_collect,
    generate_text,
    read_sample_rows,
    table,
    with_edge_case_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 30).split()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_finds_all_matches_with_and_without_broadcast(spark, broadcast_bytes):
    question = " ".join(QUESTION)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (3, "two words"),
        (4, "ONE"),
        (5, "la " * 20),
    ]
    items += [
        (6, "five small words in all"),
        (7, None),
        (8, "?!"),
        (None, "has no id"),
        (11, "É"),
    ]
    texts = [
        f"{generate_text(0, 20)}, {'-'.join(QUESTION[3:20])}!",
        " ".join(QUESTION[:12]),
        " ".join(QUESTION[17:]),
    ]
    texts += [
        "La " * 12,
        "La, " * 40,
        "Five small words in ALL",
        "small words in all",
        "it has no id",
        "é",
    ]
    texts += [
        f"{generate_text(1, 19)} one",
        f"{generate_text(1, 20)} one",
        f"{generate_text('very long', 30_000)} {question}",
    ]
    rows = with_edge_case_rows(texts)
    config = MatchConfig(broadcast_bytes=broadcast_bytes)
    actual = check_and_collect(
        find_contamination(
            table(spark, rows), table(spark, items, BENCHMARK_SCHEMA), config
        )
    )
    expected = plain.contamination([text for _, text in rows], items)
    assert to_multiset(
        (row.doc_id, row.n_words, row.hit_spans, row.item_ids) for row in actual
    ) == to_multiset((doc_id, *result) for (doc_id, _), result in zip(rows, expected))
    assert [
        row.contaminated for doc_id in (9, 10) for row in actual if row.doc_id == doc_id
    ] == [True, False]


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x180), 0x2028, 0x3000, 0x1F600]
    docs_df = table(spark, [(code, f"a{chr(code)}b") for code in code_points])
    result_df = find_contamination(
        docs_df, table(spark, [(1, "A b")], BENCHMARK_SCHEMA)
    )
    expected = [
        (code, 1, 0) if code > 0x7F or chr(code).isalnum() else (code, 2, 2)
        for code in code_points
    ]
    assert collect_rows(result_df, "doc_id", "n_words", "n_hit") == to_multiset(
        expected
    )


def test_lower_containment_threshold_allows_one_substitution_but_not_two(spark):
    def replace_words(*positions):
        return " ".join(
            "other" if position in positions else word
            for position, word in enumerate(QUESTION[:13])
        )

    docs_df = table(
        spark, enumerate([*map(replace_words, range(13)), replace_words(3, 9)])
    )
    result_df = find_contamination(
        docs_df,
        table(spark, [(1, replace_words())], BENCHMARK_SCHEMA),
        MatchConfig(containment_percent=70),
    )
    assert collect_rows(result_df, "doc_id", "n_hit") == to_multiset(
        enumerate([13] * 13 + [0])
    )


def test_sample_results_match_reference_without_python_udfs(spark, sample_dir):
    docs, items = (
        read_sample_rows(sample_dir, name) for name in ("documents", "benchmark")
    )
    reference_results = plain.contamination(
        [doc["text"] for doc in docs], [item.values() for item in items]
    )
    expected = []
    for doc, (n_words, spans, item_ids) in zip(docs, reference_results):
        n_hit = sum(end - start for start, end in spans)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    result_df = benchmark_contamination(spark, sample_dir)
    assert collect_rows(result_df) == to_multiset(expected)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
