-- Groups of documents linked by 85 % of their four-word shingles, by counting every overlap.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, list(word) OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
