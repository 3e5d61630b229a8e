"""Allow or block pages by host and path rules, using only DataFrame functions and without shuffling the pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
)

from lakeloom.frames import add_projection_barrier
from lakeloom.llm.bloom_cascade import BloomCascade, CascadeTooLargeError
from lakeloom.llm.documents import ascii_lower, null_to_empty, with_results
from lakeloom.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, max_cascade_bytes: int = 16 << 20
) -> DataFrame:
    """Return each input row with the `host` and `path` of its `url`, the longest matching `rule` and the `verdict`.

    `rules` must follow `RULE_SCHEMA`. A rule matches its host and all subdomains if the URL path starts with the rule's
    path. URLs that match no rule are allowed. Host matching is ASCII case-insensitive. A URL that is null or lacks
    `://` has an empty host and path. Ties in rule length go to a blocking rule, then to the last in alphabetical order.
    A null rule path is treated as empty, and rules without a host are ignored. Duplicate rows are preserved. If there
    are no rules, every page is allowed; if there are no pages, the result is empty.

    The rules are compiled into Bloom filter cascades that are exact for these pages. If they exceed
    `max_cascade_bytes` (several million rules by default), matching falls back to a join with identical results.
    """
    rules = _filter_valid_rules(rules)
    parsed_pages = pages.select(
        struct("*").alias("row"),
        ascii_lower(
            regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    parsed_pages = add_projection_barrier(parsed_pages, "host", "path").withColumn(
        "keys", _build_candidate_keys(rules)
    )
    try:
        evaluated_pages = _match_with_bloom_cascades(
            parsed_pages, rules, max_cascade_bytes
        )
    except CascadeTooLargeError:
        evaluated_pages = _match_with_join(parsed_pages, rules)
    return with_results(
        evaluated_pages,
        host=col("host"),
        path=col("path"),
        rule=col("winner.key"),
        verdict=when(col("winner.blocks"), BLOCK).otherwise(ALLOW),
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalize the rules, keep those that can match a URL, and add their lookup `key`.

    The key concatenates host and path, which is unambiguous because only the path can contain slashes.
    """
    normalized_rules = rules.select(
        ascii_lower("host").alias("host"),
        null_to_empty("path").alias("path"),
        col("verdict").eqNullSafe(BLOCK).alias("blocks"),
    )
    valid_rules = normalized_rules.filter(
        "host RLIKE '^[^/]+$' AND (path = '' OR startswith(path, '/'))"
    )
    return valid_rules.withColumn("key", concat("host", "path"))


def _build_candidate_keys(rules: DataFrame) -> Column:
    """Build a page's candidate lookup keys, one per distinct (host label count, path length) in `rules`."""
    rule_shapes = (
        rules.selectExpr("size(split(host, '[.]'))", "length(path)")
        .distinct()
        .collect()
    )
    keys = [
        concat(substring_index("host", ".", -n_labels), left("path", lit(path_length)))
        for n_labels, path_length in rule_shapes
    ]
    return array(keys).cast("array<string>")


def _build_precedence_key(key: Column, is_blocking: Column) -> Column:
    return struct(
        length(key).alias("length"), is_blocking.alias("blocks"), key.alias("key")
    )


def _match_with_bloom_cascades(
    parsed_pages: DataFrame, rules: DataFrame, max_bytes: int
) -> DataFrame:
    """Find each page's highest-precedence matching rule using two Bloom filter cascades.

    One separates rule keys from all other candidate keys; the other separates blocking rules from the remaining rules.
    """
    rule_cascade = BloomCascade.build(
        rules, parsed_pages.select(explode("keys").alias("key")), max_bytes
    )
    blocklist_cascade = BloomCascade.build(rules.filter("blocks"), rules, max_bytes)
    matching_keys = F.filter("keys", lambda key: rule_cascade.contains(key))
    precedence_keys = transform(
        matching_keys,
        lambda key: _build_precedence_key(key, blocklist_cascade.contains(key)),
    )
    return parsed_pages.withColumn("winner", array_max(precedence_keys))


def _match_with_join(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    candidates = parsed_pages.select("host", "path", explode("keys").alias("key"))
    matches = lookup(candidates, rules.select("key", "blocks").distinct(), "key")
    best_matches = matches.groupBy("host", "path").agg(
        F.max(_build_precedence_key(col("key"), col("blocks"))).alias("winner")
    )
    return lookup(parsed_pages, best_matches, ["host", "path"], "left")
