-- Each postable alert once per project that does not hold it yet.
WITH routes AS (SELECT DISTINCT table_name, unnest(post_to) AS project_key FROM datasets),
alerts AS (
    SELECT *, cells['alert_id'] AS source_id, cells['date_start_t0'] AS began, cells['date_end_t0'] AS ended
    FROM warehouse_rows JOIN routes USING (table_name)
)
SELECT
    project_key,
    source_id,
    began || 'T15:00:00Z' AS detection_start,
    ended || 'T15:00:00Z' AS detection_end,
    cells['alert_type'] AS alert_type
FROM alerts ANTI JOIN posted_alerts USING (project_key, source_id)
WHERE project_key IS NOT NULL AND source_id IS NOT NULL
  AND TRY_CAST(began AS DATE)::VARCHAR = began AND length(began) = 10
  AND TRY_CAST(ended AS DATE)::VARCHAR = ended AND length(ended) = 10
  AND json_type(TRY_CAST(cells['g__coordinates'] AS JSON)) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY project_key, source_id ORDER BY table_name, row_id) = 1
