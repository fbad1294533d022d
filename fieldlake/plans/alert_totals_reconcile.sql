-- Stored alerts against the provider's totals, per territory and month.
WITH numbers AS (
    SELECT table_name, map_from_entries([
        (cell.key, cell.value::BIGINT) FOR cell IN map_entries(cells)
        IF regexp_full_match(cell.value, '[0-9]{1,18}')]) AS number
    FROM warehouse_rows
), stored AS (
    SELECT number['territory_id'] AS territory_id, number['year_detec'] AS alert_year,
        number['month_detec'] AS alert_month, count(*) AS alerts
    FROM numbers WHERE table_name = 'change_alerts' GROUP BY ALL
), reported AS (
    SELECT number['territory_id'] AS territory_id, number['year'] AS alert_year,
        number['month'] AS alert_month, sum(number['total_alerts'])::BIGINT AS reported_alerts
    FROM numbers WHERE table_name = 'change_alerts__metadata' GROUP BY ALL
)
SELECT territory_id, alert_year, alert_month, coalesce(alerts, 0) AS stored_alerts, reported_alerts,
    CASE sign(stored_alerts - reported_alerts)
        WHEN -1 THEN 'short' WHEN 0 THEN 'equal' WHEN 1 THEN 'over' ELSE 'unreported'
    END AS status
FROM stored FULL JOIN reported USING (territory_id, alert_year, alert_month)
WHERE territory_id IS NOT NULL AND alert_year IS NOT NULL AND alert_month IS NOT NULL
