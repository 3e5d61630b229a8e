"""Tests for the sharded n-gram automaton, validated against the recursive reference model."""

import pytest

from lakeloom.llm.lm_scoring import ResourceLimits, score_documents, train_ngram_model
from lakeloom.llm.queries import language_model_scores
from tests.compare import to_multiset
from tests.llm import plain
from tests.llm.corpora import (
    generate_text,
    read_sample_rows,
    table,
    with_edge_case_rows,
)

TEXTS = [generate_text(seed, 5 * seed, ("a", "B")) for seed in range(1, 30)]


def round_rows(rows):
    return to_multiset(
        [round(value, 6) if isinstance(value, float) else value for value in row]
        for row in rows
    )


def test_reference_probabilities_sum_to_one_for_each_history():
    model = plain.NgramModel(TEXTS)
    tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unseen"]
    for history in [
        (None,),
        (None, "a"),
        ("a", "b"),
        ("unseen", "ab"),
        ("a", "unseen"),
    ]:
        assert sum(
            model.probability((*history, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, min_count, sizing",
    [
        (1, 2, ResourceLimits()),
        (4, 1, ResourceLimits()),
        (3, 2, ResourceLimits(4000, 2)),
    ],
)
def test_scores_match_reference_regardless_of_resource_limits(
    spark, order, min_count, sizing
):
    training_rows = with_edge_case_rows(TEXTS)
    rows = [
        *training_rows,
        (100, "wholly unseen a b"),
        (101, generate_text("very long", 20_000, ("a", "b", "c"))),
    ]
    model = train_ngram_model(
        table(spark, training_rows), order, min_count, sizing=sizing
    )
    reference_model = plain.NgramModel(
        [text for _, text in training_rows], order, min_count
    )
    assert round_rows(
        score_documents(table(spark, rows), model, sizing).collect()
    ) == round_rows((doc_id, *reference_model.scores(text)) for doc_id, text in rows)


def test_empty_training_set_gives_zero_scores(spark):
    model = train_ngram_model(table(spark, []))
    assert score_documents(table(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_documents(table(spark, []), model).collect() == []


def test_sample_scores_match_reference_and_exceed_unigram_baseline(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    scored_rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    reference_model = plain.NgramModel(
        [texts[row.doc_id] for row in scored_rows if not row.held_out]
    )
    held_out = [row for row in scored_rows if row.held_out]
    for row in held_out:
        assert row[2:] == pytest.approx(reference_model.scores(texts[row.doc_id]))
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
