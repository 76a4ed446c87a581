"""DuckDB reference implementations of the corpus queries expressible in SQL, for use in tests."""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
positions AS (
    SELECT doc_id, unnest(range(octet_length(content))) AS place,
        unnest([content[i + 1:i + 50] FOR i IN range(octet_length(content))]) AS ahead
    FROM texts),
windows AS (
    SELECT doc_id, place, ahead[1:1] AS byte,
        octet_length(ahead) = 50 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeated
    FROM positions),
bytes AS (
    SELECT doc_id, place, byte,
        bool_or(repeated) OVER (along ROWS 49 PRECEDING) AS gone,
        bool_or(repeated) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS after_gone
    FROM windows WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (gone AND after_gone IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM documents LEFT JOIN bytes USING (doc_id) GROUP BY doc_id"""

_LOWERCASE_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[i + 1:i + 10], ' ') FOR i IN range(greatest(len(words) - 9, 1))]
    ) AS phrase
    FROM items WHERE len(words) > 0),
phrases AS (
    SELECT doc_id, size, unnest(range(len(words))) AS place,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words))]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM phrases JOIN windows USING (size, phrase))
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(origin) AS component_id
FROM reached r GROUP BY doc_id"""
