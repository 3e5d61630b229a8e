"""Tests for language identification, covering held-out accuracy and edge cases."""

from lakeloom.llm.language_id import (
    UNDETERMINED,
    fit_language_centroids,
    identify_languages,
)
from lakeloom.llm.queries import language_predictions
from tests.compare import to_multiset, collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    check_and_collect,
    generate_text,
    read_sample_rows,
    table,
)

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
# Syllables for synthetic languages. The first language uses two scripts.
SCRIPTS = [
    ("aa", ("ka", "lo", "mi", "tu")),
    ("aa", ("ка", "ло", "ми", "ту")),
    ("bb", ("sche", "ung", "ver", "ig")),
]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    predictions = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert (
        sum(
            row.lang_pred == labels[row.doc_id] and not row.rejected for row in held_out
        )
        >= 0.98 * len(held_out)
        > 0
    )


def test_handles_multiple_scripts_unknown_languages_and_edge_cases(spark):
    rows = [
        (seed, generate_text(seed, 40, syllables), lang)
        for lang, syllables in SCRIPTS
        for seed in range(30)
    ]
    rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_text(0, 40), None),
        *[rows[0]] * 20,
    ]
    model = fit_language_centroids(
        table(spark, rows, LABELLED_SCHEMA), samples_per_language=40
    )
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("aa") > 1

    cases = [
        (generate_text("new", 20, syllables).upper(), lang)
        for lang, syllables in SCRIPTS
    ]
    cases += [
        ("1 " * 600_000 + generate_text("very long", 200_000, SCRIPTS[2][1]), "bb"),
        cases[0],
    ]
    cases += [
        (text, UNDETERMINED)
        for text in (None, "", "12 😀 ?", generate_text(0, 40, ("漢", "字", "語")))
    ]
    predictions = check_and_collect(
        identify_languages(table(spark, [(None, text) for text, _ in cases]), model)
    )
    assert to_multiset((row.text, row.language) for row in predictions) == to_multiset(
        cases
    )
    assert (
        sum(row.nearest == UNDETERMINED and row.cosine == 0 for row in predictions) == 3
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_centroids(table(spark, [], LABELLED_SCHEMA))
    assert collect_rows(
        identify_languages(table(spark, [(1, "word")]), model), "nearest"
    ) == to_multiset([(UNDETERMINED,)])
    assert identify_languages(table(spark, []), model).collect() == []
