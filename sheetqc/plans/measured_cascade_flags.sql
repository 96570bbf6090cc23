-- Each measured row with a flag: true when its raw key (null as '') is absent from the raw keys
-- of the same habitat's sampling sheet cut off at 2024-01-01 (blanked rows contribute '').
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
m AS (
    SELECT 'water' AS habitat, 'wm' AS "table", _row, source_mat_id FROM water_measured
    UNION ALL
    SELECT 'sediment', 'sm', _row, source_mat_id FROM sediment_measured
)
SELECT "table", CAST(_row AS BIGINT) AS _row, NOT EXISTS (
    SELECT 1 FROM parent_keys p WHERE p.habitat = m.habitat AND p.k = coalesce(m.source_mat_id, '')
) AS blanked
FROM m
