"""Tests for the predefined queries, covering parity with the reference SQL and empty or all-null inputs."""

from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeloom.llm import expected, queries
from tests.compare import assert_matches_sql
from tests.llm.corpora import generate_text, with_edge_case_rows

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "html": "string", "url": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
}
EXPECTED_SQL = {
    "url_verdicts": expected.URL_VERDICTS,
    "archived_pages": expected.ARCHIVED_PAGES,
    "benchmark_contamination": expected.BENCHMARK_CONTAMINATION,
}
NULL_INPUT_RESULTS = {
    "language_predictions": {"held_out": False, "lang_pred": "und", "score": 0.0},
    "quality_scores": {"held_out": False, "score": 0.0, "predicted": 0},
    "url_verdicts": {"host": "", "path": "", "rule": None, "verdict": "allow"},
    "language_model_scores": {"n_tokens": 1, "n_known": 1, "train_tokens": 1},
    "length_bucket_batches": {"batch_id": 0, "slot": 0, "n_tokens": 1, "text": ""},
    "archived_pages": {
        "payload_bytes": 0,
        "record_type": "response",
        "refers_to": None,
    },
    "simhash_components": {"fingerprint": "0" * 16, "component_id": None},
    "repeated_passage_removal": {"n_bytes": 0, "n_removed": 0, "n_spans": 0},
    "quality_verdicts": {"n_words": 0, "base_failed": True, "kept": False},
    "benchmark_contamination": {
        "n_words": 0,
        "n_hit": 0,
        "n_items": 0,
        "contaminated": False,
    },
}


def write_tables(output_dir, **rows_by_table):
    """Write each table as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for table_name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in rows_by_table.get(table_name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), sample_dir, EXPECTED_SQL[name]
    )


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_reference_sql_on_edge_cases(spark, tmp_path, name):
    docs = with_edge_case_rows(
        [
            generate_text(0, 300),
            generate_text(1, 300),
            generate_text(0, 300),
            *["é" * 500, "x" * 999] * 2,
        ]
    )
    urls = cycle(
        [
            "HTTP://A.Example.NET/en/1",
            None,
            "no scheme",
            "https://b.net/?/en/",
            "ftp://org/fr/#top",
            "://",
        ]
    )
    pages = [(*row, url) for row, url in zip(docs, urls)]
    items = [
        (10, generate_text(0, 20)),
        (9, generate_text(0, 13)),
        (9, "two, words"),
        (None, "ONE"),
        (2, None),
    ]
    input_dir = write_tables(
        tmp_path, documents=docs, pages=[*pages, pages[0]], benchmark=items
    )
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir), input_dir, EXPECTED_SQL[name]
    )


@pytest.mark.parametrize("name", NULL_INPUT_RESULTS)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("name", NULL_INPUT_RESULTS)
def test_all_null_row_returns_expected_defaults(spark, tmp_path, name):
    (row,) = getattr(queries, name)(
        spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, [()]))
    ).collect()
    assert {
        column: row[column] for column in NULL_INPUT_RESULTS[name]
    } == NULL_INPUT_RESULTS[name]
