"""An n-gram model represented as a weighted automaton with failure arcs.

Based on Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models" (2003). Each
state is a history, each arc is an n-gram, and a failure arc backs off to the history without its oldest token. Weights
use interpolated absolute discounting (Ney et al., 1994) over add-one smoothed unigrams, and sum to one in every state.

An n-gram's key is a 64-bit hash of its history's key and its last token, so an arc can be looked up from its state.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from lakeloom.llm.arrays import (
    byte_lengths,
    sliding_uint64_view,
    get_data_buffer,
    sizes_to_offsets,
    iter_batch_slices,
    mix64,
)

# For an n-gram used as a history, `followers` is the number of outgoing arcs and `followed` is the sum of their counts.
NGRAM_DTYPE = np.dtype(
    [("key", "<u8"), ("count", "<i8"), ("followers", "<i8"), ("followed", "<i8")]
)
EMPTY_HISTORY = np.uint64(0)
# The end-of-text token also serves as the initial history of the next text.
END_TOKEN = np.uint64(xxhash.xxh3_64_intdigest(b" "))
LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
TOKENS_PER_LANE = 24
# Tokenize in batches small enough for the working arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 18


def build_token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, with `END_TOKEN` at the start and after each text, and the token count per text."""
    batches = [
        _tokenize_batch(texts[batch_slice])
        for batch_slice in iter_batch_slices(byte_lengths(texts), BATCH_BYTES)
    ]
    tokens, lengths = zip(*batches)
    return np.concatenate(([END_TOKEN], *tokens)), np.concatenate(lengths)


def _tokenize_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = get_data_buffer(pc.ascii_lower(texts))
    text_starts = sizes_to_offsets(byte_lengths(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[:-1] != in_word[1:]
    is_boundary[text_starts] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    word_offsets = np.searchsorted(starts, text_starts)
    return (
        np.insert(
            _hash_words(data, starts, ends - starts), word_offsets[1:], END_TOKEN
        ),
        np.diff(word_offsets) + 1,
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word. Words of up to 16 bytes use a vectorized hash of their length and first and last eight bytes."""
    uint64_view = sliding_uint64_view(data)
    prefix_lengths = np.minimum(lengths, 8)
    hashes = mix64(
        uint64_view[starts] & LEADING_BYTE_MASKS.take(prefix_lengths)
    ) + lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] = (
        mix64(hashes[long_indices])
        + uint64_view[starts[long_indices] + lengths[long_indices] - 8]
    )
    for i in long_indices[lengths[long_indices] > 16]:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return mix64(hashes)


def extend_ngram_hashes(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix64(histories + tokens)


def iter_ngrams(
    stream: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield history keys, n-gram keys and a validity mask, indexed by end position, for each length up to `order`.

    An n-gram is valid only if it does not extend back past the start of its text.
    """
    histories = np.full_like(stream, EMPTY_HISTORY)
    is_valid = np.arange(len(stream)) > 0
    for length in range(1, order + 1):
        if length > 2:
            is_valid = np.roll(is_valid & (stream != END_TOKEN), 1)
        keys = extend_ngram_hashes(histories, stream)
        yield histories, keys, is_valid
        histories = np.roll(keys, 1)


class BackoffAutomaton:
    """The subset of an n-gram model reachable from a token stream.

    Arcs and their destination states use the same indices as `ngrams`. The last index is the out-of-vocabulary arc.
    """

    def __init__(
        self, ngrams: np.ndarray, stream: np.ndarray, order: int, discount: float
    ):
        """Build from `ngrams`, the model's `NGRAM_DTYPE` entries for the stream's n-grams and `EMPTY_HISTORY`."""
        self.order = order
        self.numbers = pd.Index(ngrams["key"].copy())
        self.keys, self.counts, out_degrees, out_totals = (
            np.pad(ngrams[field], (0, 1)) for field in NGRAM_DTYPE.names
        )
        self.root = self.numbers.get_indexer([EMPTY_HISTORY])[0]
        self.train_tokens = int(out_totals[self.root])
        self.base_total = self.train_tokens + int(out_degrees[self.root]) + 1

        backoff_weights = 1 - (out_totals - discount * out_degrees) / np.maximum(
            self.counts, 1
        )
        backoff_weights[self.root] = 1
        probs = (self.counts + 1) / self.base_total
        self.failure = np.full(len(self.keys), self.root)
        self.target = np.where(out_degrees > 0, np.arange(len(self.keys)), self.root)
        levels = iter_ngrams(stream, order)
        self.unigrams = prev_indices = self.numbers.get_indexer(next(levels)[1])
        for _, keys, is_valid in levels:
            # An n-gram is no more frequent than its history or its suffix, so it has an arc only if both do.
            positions = 1 + np.flatnonzero(
                is_valid[1:] & (prev_indices[:-1] >= 0) & (prev_indices[1:] >= 0)
            )
            indices = np.full(len(stream), -1)
            indices[positions] = self.numbers.get_indexer(keys[positions])
            positions = np.flatnonzero(indices >= 0)
            arcs = indices[positions]
            sources = prev_indices[positions - 1]
            suffixes = prev_indices[positions]
            discounted_probs = (self.counts[arcs] - discount) / self.counts[sources]
            probs[arcs] = discounted_probs + backoff_weights[sources] * probs[suffixes]
            self.failure[arcs] = suffixes
            self.target[arcs] = np.where(
                out_degrees[arcs] > 0, arcs, self.target[suffixes]
            )
            prev_indices = indices
        self.weight = np.log10(probs)
        self.failure_weight = np.log10(backoff_weights)

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token after the first, in stream order.

        The stream is split into lanes that advance in lockstep. A state depends only on the last `order - 1` tokens,
        so each lane starts that many tokens early to be in the correct state at its own first token.
        """
        overlap, length = self.order - 1, len(stream) - 1
        padded = np.concatenate(
            (
                np.full(overlap, END_TOKEN),
                stream[1:],
                np.full(-length % TOKENS_PER_LANE, END_TOKEN),
            )
        )
        steps = sliding_window_view(padded, overlap + TOKENS_PER_LANE)[
            ::TOKENS_PER_LANE
        ].T.copy()
        states = np.full(steps.shape[1], self.root)
        weights = np.zeros(steps.shape)
        for step, tokens in enumerate(steps):
            states, weights[step] = self._advance(states, tokens)
        return weights[overlap:].T.ravel()[:length]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per lane, backing off until an arc matches. A miss at the root is out of vocabulary."""
        arcs = np.empty_like(states)
        penalties = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            arcs[lanes] = indices = self.numbers.get_indexer(
                extend_ngram_hashes(self.keys[states], tokens[lanes])
            )
            unmatched = np.flatnonzero((indices < 0) & (states != self.root))
            lanes = lanes[unmatched]
            states = states[unmatched]
            penalties[lanes] += self.failure_weight[states]
            states = self.failure[states]
        return self.target[arcs], penalties + self.weight[arcs]


def score_texts(
    texts: pa.Array, ngrams: np.ndarray, order: int, discount: float
) -> dict[str, np.ndarray]:
    """Return token counts and summed log10 probabilities for each text."""
    stream, lengths = build_token_stream(texts)
    automaton = BackoffAutomaton(ngrams, stream, order, discount)
    counts = automaton.counts[automaton.unigrams[1:]]
    starts = sizes_to_offsets(lengths)[:-1]
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "train_tokens": np.full(len(lengths), automaton.train_tokens),
        "base_score": np.add.reduceat(
            np.log10((counts + 1) / automaton.base_total), starts
        ),
        "score": np.add.reduceat(automaton.traverse(stream), starts),
    }
