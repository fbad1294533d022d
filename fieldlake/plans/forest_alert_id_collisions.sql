-- Alert ids that several distinct points share.
WITH areas AS (
    SELECT
        dataset_id,
        source_key,
        TRY_CAST(TRY_CAST(definition_json AS JSON) -> '$.bounding_box[0]' AS DOUBLE[][]) AS ring
    FROM datasets
    WHERE source_kind = 'forest'
),
extents AS (
    SELECT
        dataset_id, source_key,
        min(corner[1]) AS west, max(corner[1]) AS east, min(corner[2]) AS south, max(corner[2]) AS north
    FROM (SELECT *, unnest(ring) AS corner FROM areas)
    GROUP BY ALL
),
in_scope AS (
    SELECT *
    FROM forest_alerts JOIN extents USING (dataset_id)
    WHERE longitude BETWEEN west AND east AND latitude BETWEEN south AND north
      AND regexp_full_match(alert_date, '\d{4}-\d\d-\d\d')
      AND TRY_CAST(alert_date AS DATE) >= DATE '2023-12-01'
),
identified AS (
    SELECT *, translate(
        alert_date || array_to_string(list_transform([latitude, longitude], lambda degrees:
            regexp_replace(degrees::VARCHAR::DECIMAL(38, 30)::VARCHAR, '(\.\d+?)0*$', '\1')), ''),
        '-.', '') AS alert_id
    FROM in_scope
)
SELECT
    dataset_id,
    alert_id,
    count(DISTINCT (latitude, longitude)) AS points,
    count(DISTINCT seq) AS deliveries,
    arg_max(latitude, seq) AS kept_latitude,
    arg_max(longitude, seq) AS kept_longitude
FROM identified
GROUP BY dataset_id, alert_id
HAVING points > 1
