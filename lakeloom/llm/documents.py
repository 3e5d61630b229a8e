"""Shared operator helpers for document keys, tokenization and spans.

A document table has an integer `doc_id` column and a `text` column. Operators pass other columns through unchanged,
except that a result column replaces an input column with the same name.
"""

import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from lakeloom.session import SHUFFLE_CLEANUP_SETTINGS, materialize, temporary_settings
from lakeloom.sources.files import temporary_folder

# In Spark regexes, whitespace means the six ASCII characters U+0009 to U+000D and U+0020.
WHITESPACE_PATTERN = r"\s"
WORD_PATTERN = r"\S+"

DOC_KEY_COLUMNS = ["doc", "variant"]
SPANS_TYPE = "array<struct<start: int, end: int>>"


def with_doc_key(docs: DataFrame, *content_cols: Column) -> DataFrame:
    """Add `DOC_KEY_COLUMNS` and nest the input in a `row` struct to avoid name collisions with intermediate columns.

    `doc` is the document ID. `variant` hashes the ID, the text and any `content_cols` to distinguish rows with
    duplicate or null IDs.
    """
    return docs.select(
        struct("*").alias("row"),
        coalesce(col("doc_id").cast("bigint"), lit(-(2**63))).alias("doc"),
        F.hash("doc_id", "text", *content_cols).alias("variant"),
    )


def with_results(keyed_docs: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns nested by `with_doc_key` and add `results`, replacing columns with the same name."""
    row = col("row")
    columns = {
        name.lower(): row[name].alias(name)
        for name in keyed_docs.schema["row"].dataType.names
    }
    return keyed_docs.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def materialize_and_release_shuffle(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` and release its upstream shuffle files, which are no longer reachable."""
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, purpose)


@contextmanager
def stored_meanwhile(parts: Sequence[DataFrame], purpose: str) -> Iterator[DataFrame]:
    """Write `parts` sequentially to a temporary folder and yield their union. The folder is deleted on exit."""
    spark = parts[0].sparkSession
    with temporary_folder(spark, purpose) as folder:
        with temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            for part in parts:
                part.write.mode("append").parquet(folder)
        yield spark.read.schema(parts[0].schema).parquet(folder)


def hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern`, or an empty array if the text is null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` ranges into a sorted `spans` array per document key."""
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn(
            "run",
            count_if("opens").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOC_KEY_COLUMNS, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )


def sum_span_lengths(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
