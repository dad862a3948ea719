"""DuckDB queries for the corpus reports, limited to the parts that can be expressed in SQL."""

import string


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _extract_words_sql(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_ascii_lower_sql('text')}, '{pattern}'), []) AS words"


_PLAIN_WORDS = _extract_words_sql(r"[^\x20\x09-\x0D]+")
_UNPUNCTUATED_WORDS = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WINDOW_STARTS = "range(1, len(words) - size + 2)"
_WINDOWS = f"[array_to_string(words[n:n + size - 1], ' ') FOR n IN {_WINDOW_STARTS}]"

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_UNPUNCTUATED_WORDS} FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_UNPUNCTUATED_WORDS}, least(len(words), 13) AS size
    FROM benchmark WHERE size > 0
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM (
        SELECT doc_id, size, unnest({_WINDOW_STARTS}) AS start, unnest({_WINDOWS}) AS passage
        FROM docs JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
    ) JOIN (SELECT item_id, unnest({_WINDOWS}) AS passage FROM items) USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_REPORT = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, if(size > 0, list_distinct({_WINDOWS}), []) AS shingles
    FROM (SELECT doc_id, {_PLAIN_WORDS}, least(len(words), 4) AS size FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM docs),
links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY source, target, one.n, other.n
    HAVING 100 * count(*) >= 80 * (one.n + other.n - count(*))
),
reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, links.target FROM reached JOIN links ON source = reached.target
)
SELECT doc_id, len(shingles) AS n_shingles, min(target) AS component_id,
    doc_id = component_id AS kept
FROM docs JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

URL_RULE_MATCHES = f"""
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parsed AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parsed.host, parsed.path, rules.host || rules.path AS rule, verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
