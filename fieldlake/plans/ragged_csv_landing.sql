-- What the landed CSV of each table must hold, computed from the records themselves.
WITH records AS (
    SELECT DISTINCT ON (seq) *
    FROM incoming_records
    WHERE NOT starts_with(table_name, '/') AND NOT list_contains(split(table_name, '/'), '..')
),
cells AS (
    SELECT table_name, '_id' AS name, row_id AS value FROM records
    UNION ALL
    SELECT table_name, cell.key, cell.value
    FROM (SELECT table_name, unnest(map_entries(cells)) AS cell FROM records)
    WHERE cell.key <> '_id'
)
SELECT
    table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY name <> '_id', name))::INT AS column_no,
    name AS header_name,
    max(count(*)) OVER (PARTITION BY table_name) AS data_rows,
    count(*) FILTER (value <> '') AS filled_cells,
    coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM cells
GROUP BY table_name, name
