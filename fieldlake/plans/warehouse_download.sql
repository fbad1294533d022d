-- Each table's file in a download, and how many columns its header has.
SELECT table_name,
    replace(replace(replace(table_name, '%', '%25'), '/', '%2F'), chr(0), '%00') || '.csv'
        AS file_name,
    count(DISTINCT column_name)::INTEGER AS "columns"
FROM (
    SELECT table_name, unnest(list_append(map_keys(cells), '_id')) AS column_name
    FROM warehouse_rows)
GROUP BY table_name
