-- Each document's size and its source's target, by resharing the excess until none is left.
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS MATERIALIZED (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
), levels (per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT sum(source_size * if(is_full, 1.5 - 2, 1.5)) / sum(weight) FILTER (NOT is_full)
    FROM (SELECT *, per_weight * weight > 2 * source_size AS is_full FROM levels, sources)
    GROUP BY per_weight
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
