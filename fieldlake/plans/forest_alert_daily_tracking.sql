-- Distinct alert points per area for every day of the look-back.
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
calendar AS (
    SELECT
        dataset_id,
        source_key AS type_alert,
        unnest(generate_series(DATE '2023-12-01', DATE '2025-06-15', INTERVAL 1 DAY)) AS moment
    FROM areas
)
SELECT
    calendar.dataset_id,
    type_alert || strftime(moment, '_%Y_%m_%d') AS row_id,
    year(moment)::SMALLINT AS alert_year,
    month(moment)::SMALLINT AS alert_month,
    day(moment)::SMALLINT AS alert_day,
    count(DISTINCT (latitude, longitude)) FILTER (seq IS NOT NULL) AS total_alerts,
    type_alert,
    if(type_alert = 'nasa_viirs_fire_alerts', 'fires', 'deforestation') AS description_alerts,
    'Global Forest Watch' AS data_source
FROM calendar
LEFT JOIN in_scope
    ON in_scope.dataset_id = calendar.dataset_id AND alert_date = strftime(moment, '%Y-%m-%d')
GROUP BY calendar.dataset_id, type_alert, moment
