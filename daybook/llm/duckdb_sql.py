"""DuckDB equivalents of the corpus queries whose output columns can all be expressed in SQL."""

CONTAMINATED_WORDS = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
listed AS (
    SELECT kind, id, len(words) AS n_words, place, word,
           list(word) OVER (PARTITION BY kind, id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM worded, unnest(words) WITH ORDINALITY AS each(word, place)
),
windows AS (
    SELECT id AS item_id, ahead AS gram FROM listed
    WHERE kind = 'item' AND len(ahead) = least(n_words, 10)
),
grams AS (
    SELECT id, place, ahead[:size] AS gram
    FROM listed, (SELECT DISTINCT len(gram) AS size FROM windows) WHERE kind = 'document'
),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM grams JOIN windows USING (gram), unnest(range(place, place + len(gram))) AS each(hit)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE kind = 'document'"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, sign(len(words)))),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM worded
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS src, other.doc_id AS dst FROM held one JOIN held other USING (shingle)
    GROUP BY src, dst, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM reached JOIN (SELECT doc_id, len(shingles) AS n_shingles FROM sets) USING (doc_id)
GROUP BY ALL"""
