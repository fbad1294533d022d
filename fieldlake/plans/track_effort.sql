-- Live tracks per project and month, with the distance and time they cover.
WITH newest AS (
    SELECT *, left(created_at, 10) AS written
    FROM field_tracks
    QUALIFY row_number() OVER (PARTITION BY dataset_id, doc_id ORDER BY seq DESC) = 1
),
points AS (
    SELECT
        seq,
        radians(fix.longitude - lag(fix.longitude) OVER walked) AS across,
        radians(fix.latitude - lag(fix.latitude) OVER walked) AS along,
        cos(radians(fix.latitude)) * cos(radians(lag(fix.latitude) OVER walked)) AS narrowing,
        epoch_us(TRY_CAST(fix.fix_time AS TIMESTAMPTZ)) // 1000000 AS moment
    FROM (SELECT seq, unnest(locations) AS fix, generate_subscripts(locations, 1) AS place FROM newest)
    WHERE abs(fix.longitude) <= 180 AND abs(fix.latitude) <= 90
    WINDOW walked AS (PARTITION BY seq ORDER BY place)
),
measured AS (
    SELECT
        seq,
        sum(2 * 6371000 * asin(sqrt(pow(sin(along / 2), 2) + narrowing * pow(sin(across / 2), 2))))
            AS walked_m,
        max(moment) - min(moment) AS walked_s
    FROM points
    GROUP BY seq
)
SELECT
    dataset_id,
    date_trunc('month', TRY_CAST(written AS DATE))::DATE AS month,
    count(*) AS tracks,
    coalesce(sum(walked_m), 0) AS metres,
    coalesce(sum(walked_s), 0)::BIGINT AS seconds
FROM newest LEFT JOIN measured USING (seq)
WHERE deleted IS NOT TRUE AND TRY_CAST(written AS DATE)::VARCHAR = written
GROUP BY ALL
