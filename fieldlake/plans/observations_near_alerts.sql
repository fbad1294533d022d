-- Live observations with alerts of the preceding 30 days within 500 metres.
WITH newest AS (
    SELECT *, left(created_at, 10) AS written
    FROM field_observations
    QUALIFY row_number() OVER (PARTITION BY dataset_id, doc_id ORDER BY seq DESC) = 1
),
visits AS (
    SELECT dataset_id, doc_id, lon, lat, TRY_CAST(written AS DATE) AS visit_day
    FROM newest
    WHERE deleted IS NOT TRUE AND abs(lon) <= 180 AND abs(lat) <= 90
      AND regexp_full_match(written, '\d{4}-\d\d-\d\d')
),
spotted AS (
    SELECT DISTINCT longitude, latitude, TRY_CAST(alert_date AS DATE) AS alert_day
    FROM forest_alerts
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
      AND regexp_full_match(alert_date, '\d{4}-\d\d-\d\d')
),
pairs AS (
    SELECT dataset_id, doc_id, alert_day, 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(latitude - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)
    ))) AS metres
    FROM visits JOIN spotted
        ON latitude BETWEEN lat - 0.01 AND lat + 0.01 AND visit_day - alert_day BETWEEN 0 AND 30
)
SELECT dataset_id, doc_id, count(*) AS alerts, min(metres) AS nearest_m, max(alert_day) AS latest_alert
FROM pairs
WHERE metres <= 500
GROUP BY ALL
