-- Per habitat and site: sampling rows, those cut off on or after 2024-01-01, measured rows,
-- and those blanked by the cascade (raw key absent from the cut sampling sheet's raw keys,
-- where blanked sampling rows contribute '').
WITH s AS (
    SELECT 'water' AS habitat, _site, _row, source_mat_id, collection_date FROM water_sampling
    UNION ALL
    SELECT 'sediment', _site, _row, source_mat_id, collection_date FROM sediment_sampling
),
m AS (
    SELECT 'water' AS habitat, _site, _row, source_mat_id FROM water_measured
    UNION ALL
    SELECT 'sediment', _site, _row, source_mat_id FROM sediment_measured
),
sb AS (
    SELECT *, coalesce(
        regexp_full_match(substr(collection_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND substr(collection_date, 1, 4) <> '0000'
        AND try_strptime(substr(collection_date, 1, 10), '%Y-%m-%d') >= TIMESTAMP '2024-01-01', false) AS blanked
    FROM s
),
parent_keys AS (
    SELECT DISTINCT habitat, CASE WHEN blanked THEN '' ELSE coalesce(source_mat_id, '') END AS k FROM sb
),
mb AS (
    SELECT m.*, NOT EXISTS (
        SELECT 1 FROM parent_keys p WHERE p.habitat = m.habitat AND p.k = coalesce(m.source_mat_id, '')
    ) AS blanked
    FROM m
),
sc AS (
    SELECT habitat, _site, count(*) AS sampling_rows, count(*) FILTER (WHERE blanked) AS sampling_blanked
    FROM sb GROUP BY habitat, _site
),
mc AS (
    SELECT habitat, _site, count(*) AS measured_rows, count(*) FILTER (WHERE blanked) AS measured_blanked
    FROM mb GROUP BY habitat, _site
)
SELECT coalesce(sc.habitat, mc.habitat) AS habitat,
       coalesce(sc._site, mc._site) AS _site,
       CAST(coalesce(sampling_rows, 0) AS BIGINT) AS sampling_rows,
       CAST(coalesce(sampling_blanked, 0) AS BIGINT) AS sampling_blanked,
       CAST(coalesce(measured_rows, 0) AS BIGINT) AS measured_rows,
       CAST(coalesce(measured_blanked, 0) AS BIGINT) AS measured_blanked
FROM sc FULL JOIN mc ON sc.habitat = mc.habitat AND sc._site = mc._site
