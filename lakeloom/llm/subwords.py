"""Subword tokenization with a pretrained tokenizer."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer


def load_subword_tokenizer(vocabulary_file: str) -> Callable[[Column], Column]:
    """Build a `tokenize` UDF for packing from a `tokenizers` JSON file, which only the driver needs to access.

    Each token is the text from its start offset to the next token's, so a token covering only part of a character may
    be empty. Special token strings in the input are treated as ordinary text.
    """
    tokenizer_json = Path(vocabulary_file).read_text("utf-8")

    @arrow_udf("array<string>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        for texts in batches:
            yield pa.concat_arrays(
                [_tokenize_text(tokenizer, text.as_py() or "") for text in texts]
            )

    return tokenize


def _tokenize_text(tokenizer: Tokenizer, text: str) -> pa.Array:
    offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    boundaries = [0, *(start for start, _ in offsets[1:]), len(text)] if offsets else []
    return pa.array(
        [[text[start:end] for start, end in pairwise(boundaries)]],
        pa.list_(pa.string()),
    )
