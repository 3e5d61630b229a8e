"""Tests for text statistics, boilerplate removal and rule-based quality filtering."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm.quality_rules import (
    REPORTED_COUNTS,
    QualityThresholds,
    apply_quality_rules,
)
from lakeloom.llm.queries import quality_verdicts
from lakeloom.llm.text_profile import profiles_of
from tests.compare import to_multiset, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    check_and_collect,
    generate_text,
    read_sample_rows,
    table,
    with_edge_case_rows,
)

SOURCE_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\t\r\x1c\x85😀", max_size=60), max_size=6))
def test_text_counts_match_reference(texts):
    profiles = profiles_of(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(map(profile.get, REPORTED_COUNTS)) for profile in profiles] == list(
        map(plain.text_counts, texts)
    )


def test_removes_boilerplate_lines_per_host(spark):
    bodies = [generate_text(seed, 60) for seed in range(9)]
    notice = generate_text("notice", 70)
    footers = [
        f"Page {i * 7} of  OUR site" if i % 2 else f" page {i} of our site\r"
        for i in range(4)
    ]
    cases = [
        (f"{bodies[i]}\n\n{footers[i]}\n{notice}", "shop", f"{bodies[i]}\n", True)
        for i in range(4)
    ]
    cases += [
        (f"{notice}\nhardly anything", "shop", "hardly anything", False),
        (notice, "shop", "", False),
    ]
    cases += [
        (notice, "blog", notice, True),
        (f"{bodies[4]}\n{notice}", None, f"{bodies[4]}\n{notice}", True),
    ]
    cases += [(bodies[5], "shop", bodies[5], True)] * 6
    rows = [(doc_id, text, host) for doc_id, (text, host, _, _) in enumerate(cases)]
    actual = check_and_collect(
        apply_quality_rules(
            table(spark, [*rows, rows[0]], SOURCE_DOCUMENTS_SCHEMA),
            limits=QualityThresholds(3),
        )
    )
    expected = [(doc_id, *case[2:]) for doc_id, case in enumerate(cases)]
    assert to_multiset(
        (row.doc_id, row.clean_text, row.kept) for row in actual
    ) == to_multiset([*expected, expected[0]])
    assert {
        (row.n_removed_lines, row.n_removed_chars) for row in actual if row.doc_id == 0
    } == {(2, len(footers[0] + notice))}


def test_profiles_edge_case_rows_without_changing_text(spark):
    rows = with_edge_case_rows(
        [
            generate_text(0, 50),
            generate_text(1, 49),
            "so on and " * 30,
            generate_text("very long", 90_000),
        ]
    )
    actual = check_and_collect(
        apply_quality_rules(
            table(spark, [(*row, None) for row in rows], SOURCE_DOCUMENTS_SCHEMA)
        )
    )
    assert to_multiset((row.doc_id, row.clean_text) for row in actual) == to_multiset(
        rows
    )
    for row in actual:
        assert tuple(row[name] for name in REPORTED_COUNTS) == plain.text_counts(
            row.text
        )
        assert (
            row.kept
            == (row.n_words >= 50 and 2 * row.n_repeat_words <= row.n_words)
            != row.base_failed
        )


def test_sample_counts_match_reference(spark, sample_dir):
    expected = [
        (doc["doc_id"], *plain.text_counts(doc["text"]))
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert collect_rows(
        quality_verdicts(spark, sample_dir), "doc_id", *REPORTED_COUNTS
    ) == to_multiset(expected)
