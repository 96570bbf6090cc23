-- Measured rows blanked by the cascade (cut-off 2024-01-01), their raw key (null as ''), and
-- whether the key stripped of edge white space equals a stripped key of a kept sampling row.
WITH sb AS (
    SELECT 'water' AS habitat, source_mat_id, collection_date FROM water_sampling
    UNION ALL
    SELECT 'sediment', source_mat_id, collection_date FROM sediment_sampling
),
flagged AS (
    SELECT habitat, source_mat_id, coalesce(
        regexp_full_match(substr(collection_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND substr(collection_date, 1, 4) <> '0000'
        AND try_strptime(substr(collection_date, 1, 10), '%Y-%m-%d') >= TIMESTAMP '2024-01-01', false) AS blanked
    FROM sb
),
parent_keys AS (
    SELECT DISTINCT habitat, CASE WHEN blanked THEN '' ELSE coalesce(source_mat_id, '') END AS k FROM flagged
),
trimmed_keys AS (
    SELECT DISTINCT habitat,
        regexp_replace(coalesce(source_mat_id, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS k
    FROM flagged WHERE NOT blanked
),
m AS (
    SELECT 'water' AS habitat, 'wm' AS "table", _row, coalesce(source_mat_id, '') AS key FROM water_measured
    UNION ALL
    SELECT 'sediment', 'sm', _row, coalesce(source_mat_id, '') FROM sediment_measured
)
SELECT "table", CAST(_row AS BIGINT) AS _row, key AS source_mat_id,
       EXISTS (SELECT 1 FROM trimmed_keys t WHERE t.habitat = m.habitat
               AND t.k = regexp_replace(m.key, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS has_trimmed_match
FROM m
WHERE NOT EXISTS (SELECT 1 FROM parent_keys p WHERE p.habitat = m.habitat AND p.k = m.key)
