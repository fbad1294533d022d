-- The latest version of every observation in an unblocked mapping project.
WITH projects AS (
    SELECT dataset_id, TRY_CAST(definition_json AS JSON) -> '$.presets[*]' AS presets
    FROM datasets
    WHERE source_kind = 'mapping' AND blocked IS NOT TRUE
)
SELECT
    dataset_id,
    doc_id,
    seq AS last_seq,
    version_id,
    deleted,
    list_filter(presets, lambda preset: (preset ->> 'docId') = preset_doc_id)[-1] ->> 'name' AS category,
    count(DISTINCT version_id) OVER (PARTITION BY dataset_id, doc_id) AS versions
FROM field_observations JOIN projects USING (dataset_id)
QUALIFY row_number() OVER (PARTITION BY dataset_id, doc_id ORDER BY seq DESC) = 1
