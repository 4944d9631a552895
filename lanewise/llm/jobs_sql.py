"""DuckDB SQL reference implementations of some :mod:`lanewise.llm.jobs` jobs, written for clarity over speed."""

import string


def _words(pattern: str) -> str:
    lowercased = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({lowercased}, '{pattern}')"


_TERMS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NON_SPACE = _words(r"[^\x20\x09-\x0D]+")

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_TERMS} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT item_id, {_TERMS} AS words FROM benchmark) WHERE len(words) > 0),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
onward AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM onward CROSS JOIN (SELECT DISTINCT size AS tried FROM windows)
    JOIN windows ON array_to_string(words[:tried], ' ') = run)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_COPIES = f"""
WITH RECURSIVE places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_NON_SPACE} AS words FROM documents)),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM places QUALIFY place <= greatest(n_words - 4, 1)),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (run)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id
FROM reached GROUP BY doc_id
"""
