-- Distinct alert points per area and day, and those that first landed over 14 days late.
WITH points AS (
    SELECT
        dataset_id,
        TRY_CAST(alert_date AS DATE) AS alert_day,
        make_timestamp(min(epoch_us(landed_at)))::DATE AS first_landed
    FROM forest_alerts
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND regexp_full_match(alert_date, '\d{4}-\d\d-\d\d')
    GROUP BY dataset_id, alert_date, latitude, longitude
)
SELECT
    dataset_id,
    alert_day,
    count(*) AS total_alerts,
    count(*) FILTER (first_landed - alert_day > 14) AS late_alerts
FROM points
WHERE alert_day BETWEEN DATE '2023-12-01' AND DATE '2025-06-15'
GROUP BY dataset_id, alert_day
