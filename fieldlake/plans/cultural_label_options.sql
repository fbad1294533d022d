-- The labels that each dataset's label set offers.
WITH lists AS (
    SELECT
        table_name AS label_set,
        unnest(['BC', 'TK']) AS label_category,
        unnest([definition -> '$.bc_labels[*]', definition -> '$.tk_labels[*]']) AS listed
    FROM (SELECT *, TRY_CAST(definition_json AS JSON) AS definition FROM datasets)
    WHERE source_kind = 'labels'
),
offered AS (SELECT *, unnest(listed) AS label, generate_subscripts(listed, 1) AS place FROM lists)
SELECT
    dataset_id,
    label_category,
    place::INT AS option_no,
    label ->> 'name' AS option_label,
    label ->> 'label_type' AS option_value,
    coalesce(list_contains(applied_labels, option_value), false) AS applied
FROM datasets JOIN offered USING (label_set)
