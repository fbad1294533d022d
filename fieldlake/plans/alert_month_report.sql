-- The stored alerts per table, month of detection and type, up to June 2025.
WITH alerts AS (
    SELECT table_name, nullif(cells['alert_type'], '') AS alert_type,
        try_cast(regexp_extract(cells['year_detec'], '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS INTEGER)
            AS alert_year,
        try_cast(regexp_extract(cells['month_detec'], '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS INTEGER)
            AS alert_month,
        try_cast(cells['area_alert_ha'] AS DOUBLE) AS hectares
    FROM warehouse_rows
    WHERE cells['alert_id'] != ''
)
SELECT table_name, alert_year, alert_month, alert_type, count(*) AS alerts,
    sum(hectares) FILTER (isfinite(hectares)) AS hectares
FROM alerts
WHERE alert_year >= 1 AND alert_month BETWEEN 1 AND 12 AND (alert_year, alert_month) <= (2025, 6)
GROUP BY ALL
