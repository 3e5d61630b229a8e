"""Remove boilerplate lines repeated across a host's documents, and reject documents that are mostly boilerplate.

Menus, cookie notices and footers are detected solely by their document frequency within a host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from lakeloom.frames import add_projection_barrier
from lakeloom.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE_PATTERN,
    with_doc_key,
    null_to_empty,
    materialize_and_release_shuffle,
    with_results,
)
from lakeloom.llm.text_profile import profile_text
from lakeloom.operators.joins import lookup

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if it appears in more than `line_documents` of a host's documents and in a fraction of
    them greater than `line_share`. A document is flagged `depleted` if boilerplate exceeds `boilerplate_share` of
    its characters. It fails the base rules if it has fewer than `min_words` words, or if more than
    `repeat_percent` percent of them are in repeated runs.
    """

    line_documents: int = 10
    line_share: float = 0.002
    boilerplate_share: float = 0.6
    min_words: int = 50
    repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add `REPORTED_COUNTS`, `clean_text` (the text without boilerplate lines) and a `kept` flag to each input row.

    `n_removed_lines`, `n_removed_chars`, `base_failed` and `depleted` explain the decision. The counts and base rules
    are evaluated on the original text.

    Identical texts are counted once, so duplicate documents or rows cannot turn their own lines into boilerplate.
    Null hosts form a separate group. Blank lines are always preserved. Null text has no words, fails the base
    rules and stays null. Empty input produces no rows.
    """
    host = col(host) if isinstance(host, str) else host
    keyed_docs = with_doc_key(docs, host)
    docs_with_host = with_doc_key(
        docs.select("doc_id", "text", host.alias("host")), col("host")
    )
    profiled = keyed_docs.withColumns(
        {
            "profile": profile_text("row.text"),
            "n_chars": length(null_to_empty("row.text")),
        }
    )
    joined = add_projection_barrier(profiled, "profile").join(
        _find_boilerplate(docs_with_host, limits), DOC_KEY_COLUMNS, "left"
    )

    profile = col("profile")
    removed_indices = coalesce("removed", array())
    removed_chars = coalesce("removed_chars", lit(0))
    too_repetitive = (
        100 * profile.n_repeat_words > limits.repeat_percent * profile.n_words
    )
    base_failed = (profile.n_words < limits.min_words) | too_repetitive
    too_much_boilerplate = removed_chars > limits.boilerplate_share * col("n_chars")
    return with_results(
        joined.withColumn(
            "lines", when(col("removed").isNotNull(), split("row.text", "\n"))
        ),
        **{name: profile[name] for name in REPORTED_COUNTS},
        base_failed=base_failed,
        n_removed_lines=size(removed_indices).cast("bigint"),
        n_removed_chars=removed_chars,
        depleted=too_much_boilerplate,
        kept=~base_failed & ~too_much_boilerplate,
        clean_text=coalesce(_remove_lines(col("lines"), removed_indices), "row.text"),
    )


def normalize_line(line: Column) -> Column:
    """Lowercase, collapse whitespace and replace numbers with 0, so lines differing only in dates or counters match."""
    collapsed = regexp_replace(line, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    return regexp_replace(lower(trim(collapsed)), "[0-9]+", "0")


def _find_boilerplate(keyed_docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the `removed` line indices and `removed_chars` for documents with boilerplate, keyed by `DOC_KEY_COLUMNS`.

    Hashes are shuffled instead of text, and counts are grouped by both host and line to avoid skew from large hosts.
    """
    hashed = keyed_docs.withColumns(
        {"host": xxhash64("row.host"), "content": xxhash64("row.text")}
    )
    exploded = hashed.select(
        *DOC_KEY_COLUMNS,
        "host",
        "content",
        posexplode(split("row.text", "\n")).alias("number", "raw"),
    )
    lines = exploded.filter(
        ~col("raw").rlike(rf"\A{WHITESPACE_PATTERN}*\z")
    ).withColumns(
        {"line": xxhash64(normalize_line(col("raw"))), "chars": length("raw")}
    )
    lines = materialize_and_release_shuffle(lines.drop("raw"), "lines")

    host_doc_counts = lines.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    line_doc_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    frequent_lines = lookup(
        line_doc_counts.filter(col("documents") > limits.line_documents),
        host_doc_counts,
        "host",
    )
    frequent_lines = materialize_and_release_shuffle(
        frequent_lines.filter(
            col("documents") > limits.line_share * col("host_documents")
        ),
        "boilerplate",
    )
    return (
        lookup(lines, frequent_lines, ["host", "line"], "left_semi")
        .select(*DOC_KEY_COLUMNS, "number", "chars")
        .distinct()
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_list("number").alias("removed"),
            F.sum("chars").alias("removed_chars"),
        )
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_indices
    )
    return array_join(transform(remaining_indices, lambda index: lines[index]), "\n")
