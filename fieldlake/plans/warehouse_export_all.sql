-- The manifest of a full export, computed from the stored tables.
WITH cells AS (
    SELECT table_name, '_id' AS name, row_id AS value FROM warehouse_rows
    UNION ALL
    SELECT table_name, unnest(map_keys(cells)), unnest(map_values(cells)) FROM warehouse_rows
)
SELECT
    table_name,
    count(*) FILTER (name = '_id') AS data_rows,
    count(DISTINCT name) AS header_columns,
    data_rows * header_columns - count(value) AS null_cells,
    count(*) FILTER (value = '') AS empty_cells,
    sum(length(value))::BIGINT AS total_chars
FROM cells
GROUP BY table_name
