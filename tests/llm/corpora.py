"""Builders for small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from lakeloom.frames import create_local_df
from lakeloom.session import temporary_settings

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "é", "zi", "pa", "ß")

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "words",
    "spans",
    "start",
    "rank",
    "count",
    "profile",
    "found",
    "keys",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "\0",
    "Ünï ÇODE 漢字 😀 İK x",
    "a\n\na\r\n a\na",
    "#|<",
)


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame from `rows`, adding passthrough columns that operators must preserve."""
    return create_local_df(spark, rows, schema).select(
        "*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS)
    )


def check_and_collect(df):
    """Collect the rows and assert that the passthrough columns added by `table` are unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def with_edge_case_rows(texts):
    """Return `(doc_id, text)` rows for `texts`, plus edge cases, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text("reused", 60)),
        (None, generate_text("unnamed", 60)),
        (None, texts[1]),
    ]


def read_sample_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def small_arrow_batches(spark, batch_size=7):
    """Temporarily shrink Arrow batches so groups span several batches, as large groups do in a real corpus."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    )
