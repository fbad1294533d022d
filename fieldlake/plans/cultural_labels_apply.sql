-- The labels in force for each dataset once its choice is applied.
SELECT dataset_id, (place - 1)::VARCHAR AS row_id, label_table, label, replaced
FROM (
    SELECT
        dataset_id,
        left(lower(table_name), 52) || '__lc_labels' AS label_table,
        unnest(coalesce(chosen_labels, applied_labels)) AS label,
        generate_subscripts(coalesce(chosen_labels, applied_labels), 1) AS place,
        chosen_labels IS NOT NULL AS replaced
    FROM datasets
)
WHERE label IS NOT NULL
