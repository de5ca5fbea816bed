"""DuckDB SQL definitions for the parts of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""

EXACT_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, unnest([{{'start': i, 'phrase': words[i:i + width - 1]}} FOR i IN range(1, len(words) - width + 2)],
                          max_depth := 2)
    FROM docs, (SELECT DISTINCT len(phrase) AS width FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(phrase))) AS word FROM passages JOIN windows USING (phrase)
),
found AS (SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY ALL)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

LICENSE_MENTIONS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases (label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS start
    FROM docs, phrases
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(start) AS n_base,
       min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
