-- Unreadable, repeated and missing pages of each pull, and the cursor of species pulls.
WITH listed AS (
    SELECT dataset_id, pull_id, page_no, source_kind, TRY_CAST(page_json AS JSON) -> (CASE source_kind
        WHEN 'survey' THEN '$.results'
        WHEN 'species' THEN '$.results'
        WHEN 'odata' THEN '$.value'
        WHEN 'entries' THEN '$.data.entries'
        WHEN 'accounts' THEN '$.users'
        ELSE '$.features' END) AS found
    FROM api_pages JOIN datasets USING (dataset_id)
),
counted AS (
    SELECT
        *,
        CASE WHEN json_type(found) = 'ARRAY' THEN json_array_length(found) END AS size,
        CASE WHEN source_kind = 'species'
             THEN list_max(TRY_CAST(found ->> '$[*].id' AS BIGINT[])) END AS last_id
    FROM listed
)
SELECT
    dataset_id,
    pull_id,
    count(*) AS pages,
    count(*) - count(size) AS unreadable_pages,
    count(*) - count(DISTINCT page_no) AS repeated_pages,
    greatest(max(page_no), 0) - count(DISTINCT page_no) FILTER (page_no > 0) AS missing_pages,
    coalesce(sum(size), 0)::BIGINT AS records,
    max(last_id) AS max_id,
    CASE WHEN source_kind = 'species' THEN bool_or(last_id IS NOT NULL AND sharing > 1) END AS stalled
FROM (
    SELECT *, count(DISTINCT page_no) OVER (PARTITION BY dataset_id, pull_id, last_id) AS sharing
    FROM counted
)
GROUP BY dataset_id, pull_id, source_kind
