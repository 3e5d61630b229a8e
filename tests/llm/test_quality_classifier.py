"""Tests for the positive-unlabelled (PU) quality classifier, covering held-out accuracy and edge cases."""

import pytest

from lakeloom.llm.quality_classifier import fit_quality_model, score_quality
from lakeloom.llm.queries import quality_scores
from tests.compare import to_multiset, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    check_and_collect,
    generate_text,
    read_sample_rows,
    table,
    with_edge_case_rows,
)

TRUSTED_SCHEMA = "doc_id bigint"


def test_held_out_accuracy_on_sample_data(spark, data_root):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(data_root / "sf0.1", "labels")
    }
    scored_rows = quality_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_estimates_prior_and_scores_with_one_third_of_positives_labelled(spark):
    positives = [generate_text(seed, 40 + seed % 30) for seed in range(900)]
    # Synthetic low-quality documents: symbol-heavy text and a single repeated phrase.
    negatives = [text.replace(" ", " $$ ") for text in positives[:300]] + [
        f"{generate_text(seed, 3)} " * 20 for seed in range(300)
    ]
    docs_df = table(
        spark,
        with_edge_case_rows(
            [*positives, *negatives, generate_text("very long", 50_000)]
        ),
    )
    model = fit_quality_model(
        docs_df,
        table(spark, zip([*range(0, 900, 3), 0, None, -5]), TRUSTED_SCHEMA),
        sample_size=1000,
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)

    scores = {
        row.text: row.score for row in check_and_collect(score_quality(docs_df, model))
    }
    assert sum(scores[text] > 0.5 for text in positives) >= 0.98 * len(positives)
    assert all(scores[text] < 0.3 for text in negatives)
    assert all(
        0 <= score <= 1 if plain.words(text) else score == 0
        for text, score in scores.items()
    )


def test_empty_training_set_gives_default_scores(spark):
    model = fit_quality_model(table(spark, []), table(spark, [], TRUSTED_SCHEMA))
    assert collect_rows(
        score_quality(table(spark, [(1, "word"), (2, None)]), model), "score"
    ) == to_multiset([(0.5,), (0.0,)])
    assert score_quality(table(spark, []), model).collect() == []
