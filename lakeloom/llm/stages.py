"""Corpus pipeline stages, each with the signature (spark, docs, data_dir).

Every stage except the last preserves its input columns. See each stage's underlying operator for how it handles
nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct

from lakeloom.llm.decontamination import find_contamination
from lakeloom.llm.documents import WORD_PATTERN, with_results
from lakeloom.llm.packing import pack_into_batches
from lakeloom.llm.quality_rules import apply_quality_rules
from lakeloom.llm.repeated_passages import remove_repeated_passages
from lakeloom.llm.simhash import drop_near_duplicates
from lakeloom.llm.tables import read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null texts, and strip boilerplate from the rest."""
    evaluated_docs = apply_quality_rules(_wrap_rows(docs), host="row.source")
    return _unwrap_rows_with_text(evaluated_docs.filter("kept"), "clean_text")


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts with no words share one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all repeated passages and drop documents left with no words as a result. Null texts are kept."""
    deduplicated_docs = remove_repeated_passages(_wrap_rows(docs)).select(
        "row", inline(array(struct("n_removed", "kept_text")))
    )
    return _unwrap_rows_with_text(
        deduplicated_docs.filter(
            (col("n_removed") == 0) | col("kept_text").rlike(WORD_PATTERN)
        ),
        "kept_text",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated with text from the `benchmark` table. Null and empty texts are kept."""
    evaluated_docs = find_contamination(
        _wrap_rows(docs), read_table(spark, data_dir, "benchmark")
    )
    return with_results(evaluated_docs.filter("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all document tokens into batches. Null text is treated as empty."""
    return pack_into_batches(docs)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a `row` struct so that operator output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_rows_with_text(wrapped_docs: DataFrame, text_column: str) -> DataFrame:
    """Restore the original columns, replacing `text` with `text_column` and recomputing `n_chars` if present."""
    length_update = (
        {"n_chars": length(text_column).cast("bigint")}
        if "n_chars" in wrapped_docs.schema["row"].dataType.names
        else {}
    )
    return with_results(wrapped_docs, text=col(text_column), **length_update)
