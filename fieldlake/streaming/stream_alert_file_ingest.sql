-- The last issue of every alert, and the number of files that hold it.
WITH files AS (
    SELECT object_path, landed_at, TRY_CAST(ltrim(file_text, chr(65279)) AS JSON) AS document
    FROM bucket_objects
    WHERE object_path ILIKE '%.geojson'
),
features AS (
    SELECT
        object_path,
        landed_at,
        unnest(document -> '$.features[*]') AS feature,
        generate_subscripts(document -> '$.features[*]', 1) AS place
    FROM files
    WHERE NOT list_contains(document ->> '$.features[*].geometry.type', 'GeometryCollection')
),
alerts AS (SELECT *, feature ->> '$.properties.id' AS alert_id FROM features)
SELECT
    alert_id,
    object_path,
    feature ->> '$.geometry.type' AS g__type,
    feature ->> '$.properties.alert_type' AS alert_type,
    feature ->> '$.properties.year_detec' AS year_detec,
    feature ->> '$.properties.month_detec' AS month_detec,
    count(DISTINCT object_path) OVER (PARTITION BY alert_id) AS files
FROM alerts
WHERE alert_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY alert_id ORDER BY landed_at DESC, object_path DESC, place DESC
) = 1
