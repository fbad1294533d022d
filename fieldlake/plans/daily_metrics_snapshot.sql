-- The platform's metrics on 15 June 2025.
WITH stored AS (
    SELECT
        table_name,
        table_name ILIKE '%mapeo%' AS is_mapeo,
        table_name ILIKE '%alerts%' AND table_name NOT ILIKE '%metadata%' AS is_alerts
    FROM warehouse_rows
    WHERE table_name NOT IN ('view_config', 'dashboards', 'slices')
),
listed AS (
    SELECT page_id, unnest(found) AS account, generate_subscripts(found, 1) AS place
    FROM (
        SELECT page_id, TRY_CAST(page_json AS JSON) -> '$.users[*]' AS found
        FROM api_pages JOIN datasets USING (dataset_id)
        WHERE source_kind = 'accounts'
    )
),
accounts AS (
    SELECT
        TRY_CAST(account ->> 'last_login' AS TIMESTAMPTZ) AS last_login,
        TRY_CAST(account ->> 'logins_count' AS BIGINT) AS logins
    FROM listed
    WHERE (account ->> 'user_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account ->> 'user_id' ORDER BY page_id DESC, place DESC) = 1
),
lake AS (
    SELECT
        coalesce(sum(size_bytes), 0) AS bytes,
        coalesce(sum(size_bytes) FILTER (starts_with(file_path, 'comapeo')), 0) AS mapping_bytes
    FROM lake_files
)
SELECT
    '20250615' AS row_id,
    DATE '2025-06-15' AS snapshot_date,
    (SELECT count(*) FROM datasets WHERE source_kind = 'mapping') AS comapeo__project_count,
    (SELECT floor(mapping_bytes * 100 / 1048576 + 0.5) / 100 FROM lake) AS comapeo__data_size_mb,
    (SELECT count(DISTINCT table_name) FROM stored) AS warehouse__tables_total,
    (SELECT count(DISTINCT table_name) FROM stored WHERE is_mapeo) AS warehouse__tables_mapeo,
    (SELECT count(DISTINCT table_name) FROM stored WHERE is_alerts) AS warehouse__tables_alerts,
    (SELECT count(*) FROM stored) AS warehouse__records_total,
    (SELECT count(*) FROM stored WHERE is_mapeo) AS warehouse__records_mapeo,
    (SELECT count(*) FROM stored WHERE is_alerts) AS warehouse__records_alerts,
    (SELECT count(*) FROM warehouse_rows WHERE table_name = 'view_config') AS explorer__dataset_views,
    (SELECT count(*) FROM warehouse_rows WHERE table_name = 'dashboards') AS superset__dashboards,
    (SELECT count(*) FROM warehouse_rows WHERE table_name = 'slices') AS superset__charts,
    (SELECT count(*) FROM lake_files) AS datalake__file_count,
    (SELECT floor(bytes * 100 / 1048576 + 0.5) / 100 FROM lake) AS datalake__data_size_mb,
    (SELECT count(*) FROM accounts) AS auth0__users,
    (SELECT count(*) FROM accounts WHERE last_login >= TIMESTAMPTZ '2025-05-16 00:00:00+00')
        AS auth0__users_signed_in_past_30_days,
    (SELECT coalesce(sum(logins), 0)::BIGINT FROM accounts) AS auth0__logins
