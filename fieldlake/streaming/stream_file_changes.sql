-- The deliveries that differ from the previous one of their file, numbered as its versions.
WITH taken AS (
    SELECT *, md5(file_text) AS md5_hex
    FROM upload_files
    WHERE file_text IS NOT NULL
    QUALIFY file_text IS DISTINCT FROM lag(file_text) OVER (
        PARTITION BY channel, target_name, file_path ORDER BY landed_at, file_id)
)
SELECT file_id, coalesce(channel, '') AS channel, target_name, file_path,
    if(row_number() OVER in_turn = 1, 'new', 'changed') AS status,
    (row_number() OVER in_turn)::INTEGER AS version_no, strlen(file_text) AS size_bytes, md5_hex,
    lead(file_id) OVER in_turn IS NULL AS is_current
FROM taken
WINDOW in_turn AS (PARTITION BY channel, target_name, file_path ORDER BY landed_at, file_id)
