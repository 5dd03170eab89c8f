WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY source, target, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT target, origin FROM reached JOIN links ON doc_id = source
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id, size
