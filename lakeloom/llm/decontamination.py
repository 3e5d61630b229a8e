"""Find benchmark passages in a corpus with a prefix-filtered set similarity join, using only DataFrame operations.

Based on Chaudhuri et al., "A primitive operator for similarity joins" (2006) and Xiao et al., "Efficient similarity
joins for near duplicate detection" (2008). Each window of a benchmark item is a set of shingles. A text containing
`needed` of a window's `n` shingles must contain at least one of any `n - needed + 1`, so only that many are joined,
choosing the rarest in the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    row_number,
    sha1,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from lakeloom.frames import add_projection_barrier
from lakeloom.llm.documents import (
    DOC_KEY_COLUMNS,
    SPANS_TYPE,
    ascii_lower,
    with_doc_key,
    merge_spans,
    materialize_and_release_shuffle,
    sum_span_lengths,
    with_results,
    extract_words,
)
from lakeloom.operators.joins import lookup

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually so that Java
# uses a single lookup table; character ranges are tested sequentially, which is ten times slower.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
BENCHMARK_WORD_PATTERN = f"[^{SEPARATORS}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark windows and flagging contaminated documents.

    A window is `window_words` consecutive words of an item, or the entire item if shorter. It matches where at least
    `containment_percent` of its shingles (`shingle_words` words each) appear at the same relative positions. A document
    is contaminated if it has a match and matches cover at least `contaminated_percent` of its words.

    The index is broadcast if its estimated size is at most `broadcast_bytes`, and shuffled otherwise. Both join
    strategies give the same results.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    contaminated_percent: int = 5
    broadcast_bytes: int = 64 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `n_words`, `hit_spans` (half-open word ranges), `n_hit`, `item_ids` and `contaminated` to each row.

    `benchmark` must have `item_id` and `text`. Only A-Z are lowercased, and non-alphanumeric ASCII separates words.
    Null texts and texts without words never match. `item_ids` is deduplicated; an item with a null ID still produces
    hits but is not listed. Duplicate documents get the same result. An empty benchmark produces no hits, and an empty
    `docs` returns no rows.
    """
    if not 0 < config.containment_percent <= 100:
        raise ValueError("containment_percent must be from 1 to 100")
    keyed_docs = with_doc_key(docs)
    item_windows = materialize_and_release_shuffle(
        _build_item_windows(benchmark, config.window_words), "item-windows"
    )
    texts = add_projection_barrier(
        keyed_docs.select(*DOC_KEY_COLUMNS, _tokenize("row.text").alias("words")),
        "words",
    )
    matches = materialize_and_release_shuffle(
        _find_occurrences(
            texts, item_windows.select("window_id", "window").distinct(), config
        ),
        "occurrences",
    )

    matched_items = lookup(
        matches.select(*DOC_KEY_COLUMNS, "window_id").distinct(),
        item_windows.drop("window"),
        "window_id",
    )
    item_ids = matched_items.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = materialize_and_release_shuffle(
        merge_spans(matches).join(item_ids, DOC_KEY_COLUMNS), "hits"
    )

    docs_with_counts = keyed_docs.withColumn(
        "n_words",
        size(extract_words("row.text", BENCHMARK_WORD_PATTERN)).cast("bigint"),
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    n_words = col("n_words")
    n_hit = sum_span_lengths(spans)
    return with_results(
        docs_with_counts.join(hits, DOC_KEY_COLUMNS, "left"),
        n_words=n_words,
        hit_spans=spans,
        n_hit=n_hit,
        item_ids=coalesce("item_ids", array()),
        contaminated=(n_hit > 0)
        & (100 * n_hit >= config.contaminated_percent * n_words),
    )


def _tokenize(text_col: str) -> Column:
    return extract_words(ascii_lower(text_col), BENCHMARK_WORD_PATTERN)


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        "size(words) > 0"
    )
    return (
        items.selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {window_words}) AS window")
        .withColumn("window_id", unhex(sha1(concat_ws(" ", "window"))))
        .distinct()
    )


def _hash_shingle(words_col: str, start_col: str, max_width: int) -> Column:
    """Hash the `width` words starting at `start_col`. xxhash64 skips nulls, so one expression handles all widths."""
    words = (
        when(col("width") > offset, get(words_col, col(start_col) + offset))
        for offset in range(max_width)
    )
    return xxhash64(*words)


def _build_window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    return (
        windows.withColumn("length", size("window"))
        .withColumn("width", least("length", lit(config.shingle_words)))
        .withColumn("n_shingles", expr("length - width + 1"))
        .withColumn(
            "needed", expr(f"(n_shingles * {config.containment_percent} + 99) DIV 100")
        )
        .withColumn("offset", explode(expr("sequence(0, n_shingles - 1)")))
        .withColumn("shingle", _hash_shingle("window", "offset", config.shingle_words))
    )


def _build_text_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per position and width. The positional filter later drops shingles truncated at a text's end."""
    return (
        texts.withColumn("n_words", size("words"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("place", explode(expr("sequence(0, greatest(n_words - width, 0))")))
        .withColumn("shingle", _hash_shingle("words", "place", max(widths)))
        .drop("width")
    )


def _find_occurrences(
    texts: DataFrame, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, `window_id`, `start` and `end` for every verified match."""
    index = materialize_and_release_shuffle(
        _build_window_shingles(windows, config), "window-shingles"
    )
    # Estimated size per index entry: its shingle plus, for prefix entries, its words with 16 bytes of overhead each.
    entry_bytes = "32 + IF(offset <= n_shingles - needed, 128 + 16 * length + octet_length(concat_ws('', window)), 0)"
    widths, index_bytes = index.agg(
        collect_set("width"), F.sum(expr(entry_bytes))
    ).first()
    can_broadcast = (index_bytes or 0) <= config.broadcast_bytes
    shingles = _build_text_shingles(texts, sorted(widths) or [1])

    def join_on_shingle(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return (
            df.join(broadcast(lookup_df), "shingle")
            if can_broadcast
            else lookup(df.drop("words"), lookup_df, "shingle")
        )

    frequencies = (
        join_on_shingle(shingles, index.select("shingle").distinct())
        .groupBy("shingle")
        .count()
    )
    prefixes = materialize_and_release_shuffle(
        _select_prefix_shingles(index, frequencies), "prefixes"
    )
    candidates = (
        join_on_shingle(shingles, prefixes)
        .withColumn("start", expr("place - offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
    )
    if not can_broadcast:
        candidate_windows = collect_set(
            struct("window_id", "window", "start", "length", "width", "needed")
        ).alias("wanted")
        candidates = texts.join(
            candidates.groupBy(*DOC_KEY_COLUMNS).agg(candidate_windows), DOC_KEY_COLUMNS
        ).select(*DOC_KEY_COLUMNS, "words", inline("wanted"))
    return _verify_candidates(candidates)


def _select_prefix_shingles(index: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingles as its prefix. Those absent from the corpus need no join and are dropped."""
    by_rarity = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        lookup(index, frequencies, "shingle", "left")
        .withColumn("rarity", row_number().over(by_rarity))
        .filter("rarity <= n_shingles - needed + 1 AND count IS NOT NULL")
        .drop("rarity", "count")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Verify candidates against the actual words so that hash collisions cannot cause false positives."""
    passages = candidates.withColumn(
        "passage", expr("slice(words, start + 1, length)")
    ).drop("words")
    aligned_shingles = "filter(sequence(1, length - width + 1), at -> slice(passage, at, width) = slice(window, at, width))"
    return (
        add_projection_barrier(passages, "passage")
        .filter(f"passage = window OR size({aligned_shingles}) >= needed")
        .selectExpr(*DOC_KEY_COLUMNS, "window_id", "start", "start + length AS end")
    )
