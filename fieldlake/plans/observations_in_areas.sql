-- The areas that hold each live observation, by testing it against every edge at its latitude.
WITH points AS (
    SELECT dataset_id, doc_id, lon, lat
    FROM (
        SELECT * FROM field_observations
        QUALIFY row_number() OVER (PARTITION BY dataset_id, doc_id ORDER BY seq DESC) = 1)
    WHERE deleted IS NOT TRUE AND isfinite(lon) AND isfinite(lat)
), written AS (
    SELECT 'feature' AS area_kind, table_name AS area_table, row_id AS area_id,
        cells['g__type'] AS kind, try_cast(cells['g__coordinates'] AS JSON) AS coordinates
    FROM warehouse_rows WHERE kind IN ('Polygon', 'MultiPolygon')
    UNION ALL
    SELECT 'monitored', table_name, dataset_id::VARCHAR, 'Polygon',
        try_cast(definition_json AS JSON) -> 'bounding_box'
    FROM datasets WHERE source_kind = 'forest'
), nested AS (
    SELECT area_kind, area_table, area_id, [[[
        [if(json_type(it) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(it AS DOUBLE), NULL)
            FOR it IN [corner -> 0, corner -> 1]]
        FOR corner IN ring] FOR ring IN polygon] FOR polygon IN from_json(
            if(kind = 'Polygon', json_array(coordinates), coordinates), '[[["JSON"]]]')] AS polygons
    FROM written
), parts AS (
    SELECT area_kind, area_table, area_id,
        unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS part
    FROM nested
    WHERE list_count(polygons) = len(polygons) AND NOT list_contains([
        coalesce(len(ring) >= 4 AND ring[1] = ring[-1]
            AND list_count(flatten(ring)) = 2 * len(ring), false)
        FOR ring IN flatten(polygons)], false)
), edges AS (
    SELECT * EXCLUDE (ends), list_min(ends)[2] AS x1, list_min(ends)[1] AS y1,
        list_max(ends)[2] AS x2, list_max(ends)[1] AS y2
    FROM (
        SELECT * EXCLUDE (corners), unnest([
            [list_reverse(corners[nth]), list_reverse(corners[nth + 1])]
            FOR nth IN range(1, len(corners))]) AS ends
        FROM (
            SELECT * EXCLUDE (rings), unnest(rings) AS corners,
                generate_subscripts(rings, 1) AS ring
            FROM parts))
), per_ring AS (
    SELECT dataset_id, doc_id, area_kind, area_table, area_id, part, ring,
        bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches,
        count_if(side > 0 AND lat < y2) % 2 = 1 AS inside
    FROM (
        SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
        FROM points JOIN edges ON lat BETWEEN y1 AND y2)
    GROUP BY ALL
)
SELECT DISTINCT dataset_id, doc_id, area_kind, area_table, area_id
FROM per_ring
GROUP BY dataset_id, doc_id, area_kind, area_table, area_id, part
HAVING bool_or(touches) OR max(ring) FILTER (inside) = 1
