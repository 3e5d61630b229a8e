"""DuckDB SQL reference implementations of three queries, used to validate the Spark results independently."""

import string

_ASCII_LOWER_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_WORDS_SQL = rf"regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = f"""
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), located AS (
    SELECT row_number() OVER () AS page, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, located.host, located.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH captures AS (
    SELECT DISTINCT page_id, url, coalesce(html, '') AS html FROM pages
), ranked AS (
    SELECT *, strlen(html) >= 1000 AND row_number() OVER copies > 1 AS revisits, max(page_id) OVER copies AS holder
    FROM captures
    WINDOW copies AS (PARTITION BY html ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
    IF(revisits, 'revisit', 'response') AS record_type, IF(revisits, holder, NULL) AS refers_to
FROM ranked
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item_id, unnest([words[place + 1:place + width] FOR place IN range(len(words) - width + 1)]) AS passage
    FROM items
    WHERE width > 0
), passages AS (
    SELECT doc, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([words[place + 1:place + width] FOR place IN range(len(words) - width + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width BETWEEN 1 AND len(words)
), hits AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words
"""
