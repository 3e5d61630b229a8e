"""Per-document text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lakeloom.llm.arrays import (
    byte_lengths,
    get_data_buffer,
    dictionary_encode_words,
    sizes_to_offsets,
    iter_batch_slices,
)
from lakeloom.llm.documents import null_to_empty

# Byte values included in each count. UTF-8 continuation bytes are excluded, so byte counts equal code point counts.
CHARACTER_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in b" \t\n\v\f\r" and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".",
    "n_pauses": b",;:",
    "n_outcries": b"!?",
}
COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)
BATCH_BYTES = 1 << 18


def profile_text(text: Column | str) -> Column:
    """Return a struct of the `COUNTS` statistics for the full text. All counts are zero for null text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line. `n_repeat_words` counts words in a trigram that occurs more than once in the text.
    """
    return arrow_udf(profiles_of, ", ".join(f"{name} bigint" for name in COUNTS))(
        null_to_empty(text)
    )


def profiles_of(texts: pa.Array) -> pa.Array:
    counts = np.zeros((len(COUNTS), len(texts)), np.int64)
    for batch_slice in iter_batch_slices(byte_lengths(texts), BATCH_BYTES):
        batch = texts[batch_slice]
        counts[:, batch_slice] = [
            *_count_words(batch),
            *_count_lines(batch),
            *_count_characters(batch),
        ]
    return pa.StructArray.from_arrays(list(counts), COUNTS)


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    doc_indices, word_ids, vocabulary = dictionary_encode_words(texts)
    # Factorize words per document, then bigrams, so that trigram ids fit in 64 bits without collisions.
    doc_word_ids, distinct_doc_words = pd.factorize(
        doc_indices * len(vocabulary) + word_ids
    )
    bigram_ids, _ = pd.factorize(
        doc_word_ids[:-1] * len(distinct_doc_words) + doc_word_ids[1:]
    )
    trigram_ids = pd.Series(
        bigram_ids[:-1] * len(distinct_doc_words) + doc_word_ids[2:]
    )
    repeat_starts = np.flatnonzero(trigram_ids.duplicated(keep=False))
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    doc_indices_per_metric = (
        doc_indices,
        distinct_doc_words // max(len(vocabulary), 1),
        doc_indices[is_repeated],
    )
    return [
        np.bincount(indices, minlength=len(texts)) for indices in doc_indices_per_metric
    ]


def _count_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return np.array(
        [(len(lines), len(lines) - len(set(lines))) for lines in lines_per_doc]
    ).T


def _count_characters(texts: pa.Array) -> list[np.ndarray]:
    text_buffers = np.split(
        get_data_buffer(texts), sizes_to_offsets(byte_lengths(texts))[1:-1]
    )
    histograms = np.array(
        [np.bincount(buffer, minlength=256) for buffer in text_buffers]
    )
    return [
        histograms[:, list(byte_values)].sum(axis=1)
        for byte_values in CHARACTER_CLASSES.values()
    ]
