-- The words of each document that lie in a benchmark window, by looking up every place in it.
WITH texts AS (
    SELECT *, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT text_no, doc_id, item_id, len(words) AS n,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), stretches AS MATERIALIZED (
    SELECT doc_id, item_id, n, place, list(word) OVER ahead AS stretch
    FROM placed
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT item_id, stretch FROM stretches WHERE doc_id IS NULL AND len(stretch) = least(n, 10)
), probes AS (
    SELECT doc_id, place, stretch[:width] AS stretch
    FROM stretches, (SELECT DISTINCT len(stretch) AS width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(stretch))) AS hit
    FROM probes JOIN windows USING (stretch)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
