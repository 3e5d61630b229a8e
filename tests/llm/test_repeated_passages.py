"""Tests for repeated passage removal against a brute-force count of every window."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, sort_array

from lakeloom.llm import repeated_passages
from lakeloom.llm.queries import repeated_passage_removal
from lakeloom.llm.repeated_passages import remove_repeated_passages
from lakeloom.llm.suffix_ranks import SUFFIX_BATCH_SIZE, rerank
from lakeloom.session import CHECKPOINT_DIR
from tests.compare import to_multiset, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    check_and_collect,
    generate_text,
    read_sample_rows,
    table,
    small_arrow_batches,
    with_edge_case_rows,
)


def generate_overlapping_texts(window):
    """Generate texts with overlaps around the window size, periodic patterns and one very frequent passage."""
    rng = random.Random(window)
    texts = [generate_text(seed, window) for seed in range(6)]
    for seed in range(40):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        length = rng.choice([window - 1, window, window + 1, 3 * window])
        texts.append(
            generate_text(f"a{seed}", seed % 5)
            + source[start : start + length]
            + generate_text(f"z{seed}", seed % 7)
        )
    passage = generate_text("passage", window // 2)
    digits = "".join(rng.choices("0123456789", k=window))
    texts += [
        f"{generate_text(seed + 100, 3)} {passage} {generate_text(seed + 200, 3)}"
        for seed in range(25)
    ]
    texts += [
        "x" * window,
        "y" * (window + 1),
        "ab" * 2 * window,
        "é" * window + "!",
        f"q{digits}r{digits[:-1]}",
    ]
    return [
        *texts,
        digits[: window // 2],
        digits[window // 2 :],
        "ä" + passage + "ö",
        "¤" + passage + "ü",
    ]


@pytest.mark.parametrize("window", [9, 200])
def test_removal_is_exact_when_groups_span_batches(spark, window):
    rows = with_edge_case_rows(
        [
            *generate_overlapping_texts(window),
            generate_text("very long", 60 * window) + generate_text(2, window),
        ]
    )
    with small_arrow_batches(spark, 23):
        actual = check_and_collect(remove_repeated_passages(table(spark, rows), window))
    expected = plain.remove_repeated_bytes([text for _, text in rows], window)
    assert to_multiset(
        (row.doc_id, row.text, row.removed_spans, bytes(row.kept_bytes))
        for row in actual
    ) == to_multiset((*row, *result) for row, result in zip(rows, expected))
    for row in actual:
        assert row.n_bytes - row.n_removed == len(row.kept_bytes)
        assert (row.kept_text is None) == (row.text is None)
        assert (
            0
            <= len(row.kept_bytes) - len((row.kept_text or "").encode())
            <= 6 * len(row.removed_spans)
        )


def test_removal_matches_reference_on_sample_documents(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, plain.remove_repeated_bytes([doc["text"] for doc in docs], 200)
        )
        for size in [len(doc["text"].encode())]
    ]
    assert collect_rows(repeated_passage_removal(spark, sample_dir)) == to_multiset(
        expected
    )


def test_rerank_keeps_exactly_the_tied_suffixes_with_hot_key_in_one_partition(spark):
    key_expr = "CASE WHEN id < 500 OR id % 1000 = 0 THEN 0 WHEN id % 2 = 0 THEN id % 700 + 1 ELSE -id END"
    suffixes_df = spark.range(0, 4000, 1, 4).selectExpr(
        "id AS doc", "0 AS variant", "0 AS start", f"{key_expr} AS head"
    )

    def collect_doc_groups(df, column):
        return collect_rows(
            df.groupBy(column).agg(sort_array(collect_list("doc")).alias("docs")),
            "docs",
        )

    tied_groups = to_multiset(
        group for group in collect_doc_groups(suffixes_df, "head") if len(group[0]) > 1
    )
    assert (
        collect_doc_groups(
            rerank(suffixes_df, ["head"], 400 * SUFFIX_BATCH_SIZE), "rank"
        )
        == tied_groups
    )


def test_frequent_short_passage_is_not_checkpointed_per_window(spark):
    passage = generate_text("passage", 40)[:130]
    rows = [
        (
            doc_id,
            f"{generate_text(f'a{doc_id}', 20)}{passage}{generate_text(f'z{doc_id}', 20)}",
        )
        for doc_id in range(3000)
    ]
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_files = set(checkpoint_dir.glob("*/*/fringes-*/*.parquet"))
    with small_arrow_batches(spark, 500):
        assert collect_rows(
            remove_repeated_passages(table(spark, rows)), "n_removed"
        ) == {(0,): len(rows)}
    checkpoint_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.glob("*/*/fringes-*/*.parquet")) - existing_files
    )
    assert 0 < checkpoint_bytes < sum(len(text) for _, text in rows)


def test_rank_group_fitting_one_task_resolves_in_one_pass_across_batch_boundaries(
    spark,
):
    passage = generate_text("passage", 40)[:170]
    rows = [
        (
            doc_id,
            f"{generate_text(f'a{doc_id}', 20)}{passage}{generate_text(f'z{doc_id}', 20)}",
        )
        for doc_id in range(200)
    ]
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_dirs = set(checkpoint_dir.glob("*/*/fringes-*"))
    with small_arrow_batches(spark, 50):
        remove_repeated_passages(table(spark, rows))
    checkpoint_df = spark.read.parquet(
        *map(str, set(checkpoint_dir.glob("*/*/fringes-*")) - existing_dirs)
    )
    assert checkpoint_df.filter("end IS NULL").count() == 0


def test_removal_is_exact_when_rank_groups_stay_oversized_at_full_window_length(
    spark, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "SEEDS_AT_ONCE", 2)
    monkeypatch.setattr(repeated_passages, "SEEDS_PER_LANE", 2)
    rows = [
        *with_edge_case_rows(generate_overlapping_texts(200)),
        *5 * [(None, generate_text("resent", 60))],
    ]
    with small_arrow_batches(spark, 101):
        actual = check_and_collect(remove_repeated_passages(table(spark, rows)))
    expected = plain.remove_repeated_bytes([text for _, text in rows], 200)
    assert to_multiset(
        (row.doc_id, row.text, row.removed_spans, bytes(row.kept_bytes))
        for row in actual
    ) == to_multiset((*row, *result) for row, result in zip(rows, expected))
