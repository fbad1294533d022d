-- What becomes of the rows that land each day, under a look-back of three months.
WITH dated AS (
    SELECT *, DATE '1970-01-01' + floor(epoch(landed_at) / 86400)::INTEGER AS landed_day,
        (date_trunc('month', landed_day) - INTERVAL 3 MONTH)::DATE AS horizon,
        if(regexp_full_match(alert_date, '\d{4}-\d\d-\d\d') AND alert_date >= '0001',
            try_cast(alert_date AS DATE), NULL) AS day
    FROM forest_alerts
), judged AS (
    SELECT *, CASE
        WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE OR day IS NULL THEN 'invalid'
        WHEN day < horizon THEN 'expired'
        WHEN row_number() OVER alike > 1 THEN 'repeated'
        ELSE 'fresh' END AS kind
    FROM dated
    WINDOW alike AS (PARTITION BY dataset_id, latitude, longitude, alert_date ORDER BY landed_at)
)
SELECT dataset_id, landed_day, horizon,
    count(*) FILTER (kind = 'fresh') AS fresh_alerts,
    count(*) FILTER (kind = 'repeated') AS repeated_rows,
    count(*) FILTER (kind = 'expired') AS expired_rows,
    count(*) FILTER (kind = 'invalid') AS invalid_rows
FROM judged
GROUP BY ALL
