"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_true_spans(mask):
    """Return the half-open index range of each run of true values."""
    runs = (
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def remove_repeated_bytes(texts, window_size):
    """Remove repeated byte windows and return `(removed spans, remaining bytes)` for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + window_size]
        for content in contents
        for i in range(len(content) - window_size + 1)
    )
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if window_counts[content[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        results.append(
            (
                find_true_spans(mask),
                bytes(
                    byte for byte, is_repeated in zip(content, mask) if not is_repeated
                ),
            )
        )
    return results


def simhash(text):
    tokens = words(lower(text))
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(vertices, edges):
    """Map each vertex to the set of vertices in its connected component."""
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if dst not in component_by_vertex[src]:
            component_by_vertex |= dict.fromkeys(
                merged := component_by_vertex[src] | component_by_vertex[dst], merged
            )
    return component_by_vertex


def hamming_components(fingerprints, radius):
    distinct = set(fingerprints)
    edges = (
        (left, right)
        for left, right in combinations(distinct, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    )
    return components(distinct, edges)


def text_counts(text):
    """Return `(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def benchmark_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def contamination(texts, benchmark_items):
    """Return `(word count, matched spans, sorted IDs of matched benchmark items)` for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := benchmark_words(text):
            for i in range(max(len(tokens) - 12, 1)):
                item_ids_by_ngram[tokens[i : i + 13]].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for tokens in map(benchmark_words, texts):
        mask, matched_ids = [False] * len(tokens), set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(tokens[i : i + length]):
                    mask[i : i + length] = [True] * length
                    matched_ids |= item_ids - {None}
        results.append((len(tokens), find_true_spans(mask), sorted(matched_ids)))
    return results


class NgramModel:
    """Recursive n-gram model with interpolated absolute discounting. `None` is both the start and end token."""

    def __init__(self, texts, order=3, min_count=2, discount=0.75):
        self.order, self.discount = order, discount
        raw_counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self._grams(text)
            for start in range(len(ngram))
        )
        self.counts = Counter(
            {
                ngram: count
                for ngram, count in raw_counts.items()
                if len(ngram) == 1 or count >= min_count
            }
        )
        self.claimed = Counter()
        for ngram, count in self.counts.items():
            self.claimed[ngram[:-1]] += count - discount
        unigram_counts = [
            count for ngram, count in raw_counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.vocabulary = len(unigram_counts)

    def _grams(self, text):
        tokens = (None, *words(lower(text)), None)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        history = ngram[:-1]
        if not history:
            return (self.counts[ngram] + 1) / (self.tokens + self.vocabulary + 1)
        if not (history_count := self.counts[history]):
            return self.probability(ngram[1:])
        discounted_prob = max(self.counts[ngram] - self.discount, 0) / history_count
        return discounted_prob + (
            1 - self.claimed[history] / history_count
        ) * self.probability(ngram[1:])

    def scores(self, text):
        """Return `(n_tokens, n_known, train_tokens, base_score, score)`."""
        ngrams = self._grams(text)
        n_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            self.tokens,
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def url_verdict(url, rules):
    """Return `(host, path, rule, verdict)` using the longest matching rule. Unmatched URLs are allowed."""
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict
