-- The last delivery of each pulled dataset up to 15 June 2025.
WITH deliveries AS (
    SELECT dataset_id, make_timestamp(epoch_us(landed_at))::DATE AS landed
    FROM (
        SELECT dataset_id, landed_at FROM api_pages
        UNION ALL SELECT dataset_id, landed_at FROM field_observations
        UNION ALL SELECT dataset_id, landed_at FROM field_tracks
        UNION ALL SELECT dataset_id, landed_at FROM forest_alerts
    )
)
SELECT
    dataset_id,
    source_kind,
    table_name,
    max(landed) FILTER (landed <= DATE '2025-06-15') AS last_landed,
    (DATE '2025-06-15' - last_landed)::INT AS days_since,
    last_landed IS NULL OR days_since > 30 AS is_quiet
FROM datasets LEFT JOIN deliveries USING (dataset_id)
WHERE blocked IS NOT TRUE AND source_kind NOT IN ('alerts', 'labels')
GROUP BY dataset_id, source_kind, table_name
