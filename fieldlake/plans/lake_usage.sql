-- Files and bytes of the lake by top folder and ending.
SELECT
    CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) ELSE '' END AS folder,
    CASE WHEN contains(split_part(file_path, '/', -1), '.')
         THEN lower(split_part(file_path, '.', -1)) ELSE '' END AS ending,
    count(*) AS files,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    ((sum(size_bytes) * 200 + 1048576) // 2097152)::DOUBLE / 100 AS size_mb
FROM lake_files
GROUP BY ALL
