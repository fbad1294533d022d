-- Stored alerts that a project should get and does not hold yet.
WITH routes AS (SELECT DISTINCT table_name, unnest(post_to) AS project_key FROM datasets),
alerts AS (
    SELECT *, list_transform([cells['date_start_t0'], cells['date_end_t0']], lambda written:
        CASE WHEN TRY_CAST(written AS DATE)::VARCHAR = written AND length(written) = 10
             THEN written || 'T15:00:00Z' END) AS instants
    FROM warehouse_rows JOIN routes USING (table_name)
    WHERE project_key IS NOT NULL
)
SELECT
    project_key,
    table_name,
    row_id,
    cells['alert_id'] AS source_id,
    cells['alert_type'] AS alert_type,
    cells['g__type'] AS geometry_type,
    cells['g__coordinates'] AS coordinates,
    instants[1] AS detection_start,
    instants[2] AS detection_end,
    list_count(instants) = 2
        AND coalesce(json_type(TRY_CAST(coordinates AS JSON)) = 'ARRAY', false) AS sendable
FROM alerts
WHERE NOT EXISTS (
    SELECT 1 FROM posted_alerts AS posted
    WHERE posted.project_key = alerts.project_key AND posted.source_id = alerts.cells['alert_id']
)
