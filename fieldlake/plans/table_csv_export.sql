-- Every cell of the exported table, as stored.
WITH stored AS (SELECT * FROM warehouse_rows WHERE table_name = 'survey_01'),
header AS (SELECT unnest(map_keys(cells)) AS column_name FROM stored UNION SELECT '_id')
SELECT
    row_id,
    column_name,
    CASE WHEN column_name = '_id' THEN row_id ELSE cells[column_name] END AS value
FROM (SELECT *, unnest((SELECT list(column_name) FROM header)) AS column_name FROM stored)
