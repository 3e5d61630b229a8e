"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import corpus_pipeline
from lakeloom.llm.documents import materialize_and_release_shuffle
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, check_and_collect, generate_text, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, n_words string"
QUESTION = generate_text("question", 30)
PASSAGE = generate_text("passage", 60)
FOOTER = "all rights reserved"


def write_tables(spark, output_dir, rows, benchmark_items):
    docs = [
        (doc_id, text, None, "site" if doc_id else None, len(text or ""), "own", "own")
        for doc_id, text in rows
    ]
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        str(output_dir / "documents.parquet")
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in (None, *range(1, 13))} | {
        13: generate_text("very long", 20_000)
    }
    duplicates = {20: clean[1], 21: clean[13] + " and more"}
    overlapping = {
        30: f"{generate_text(30, 60)}<{PASSAGE}",
        31: f"{PASSAGE}>{generate_text(31, 60)}",
        32: PASSAGE,
    }
    contaminated = {40: f"{generate_text(40, 60)} {QUESTION}"}
    rows = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id else text)
        for doc_id, text in clean.items()
    ]
    rows += [
        *(duplicates | overlapping | contaminated).items(),
        *enumerate([*EDGE_CASE_TEXTS, "buy it now " * 40], 50),
        rows[2],
    ]
    input_dir = write_tables(spark, tmp_path, rows, [(1, QUESTION)])

    trimmed = {30: f"{generate_text(30, 60)}<", 31: f">{generate_text(31, 60)}"}
    expected = [
        clean | duplicates | overlapping | contaminated,
        clean | overlapping | contaminated,
        clean | trimmed | contaminated,
        clean | trimmed,
    ]
    docs_df = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (stage_name, stage), expected_texts in zip(
        filter_stages, expected, strict=True
    ):
        docs_df = materialize_and_release_shuffle(
            stage(spark, docs_df, input_dir), stage_name
        )
        output_rows = check_and_collect(docs_df)
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id: row.text for row in output_rows} == expected_texts
        assert len(output_rows) == len(expected_texts) + (stage_name == "quality_rules")
        assert all(
            (row.n_chars, row.kept, row.n_words) == (len(row.text), "own", "own")
            for row in output_rows
        )
    token_counts = dict(
        pack_stage(spark, docs_df, input_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
        .collect()
    )
    assert token_counts == {
        doc_id: len(plain.words(text)) + 1 for doc_id, text in expected[-1].items()
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
