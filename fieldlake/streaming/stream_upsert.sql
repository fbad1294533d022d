-- The last write to every cell.
WITH records AS (SELECT * FROM incoming_records WHERE row_id <> ''),
writes AS (
    SELECT table_name, row_id, seq, '_id' AS field, row_id AS value FROM records
    UNION ALL
    SELECT table_name, row_id, seq, cell.key, nullif(cell.value, '')
    FROM (SELECT *, unnest(map_entries(cells)) AS cell FROM records)
    WHERE cell.key <> '_id'
)
SELECT table_name, row_id, field, value, seq AS last_seq
FROM writes
QUALIFY row_number() OVER (PARTITION BY table_name, row_id, field ORDER BY seq DESC) = 1
