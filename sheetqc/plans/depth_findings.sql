-- Sampling depths above the site's total water-column depth: both normalised texts must be
-- decimal numbers; the bound is the site's lowest-_row observatory row.
-- A NULL depth is carried as chr(0) so that arg_min still picks the first row.
WITH first_rows AS (
    SELECT 'water' AS habitat, _site, arg_min(tot_depth_water_col, _row) AS bound_raw, true AS has
    FROM (SELECT _site, _row, coalesce(tot_depth_water_col, chr(0)) AS tot_depth_water_col FROM water_observatory)
    GROUP BY _site
    UNION ALL
    SELECT 'sediment', _site, arg_min(tot_depth_water_col, _row), true
    FROM (SELECT _site, _row, coalesce(tot_depth_water_col, chr(0)) AS tot_depth_water_col FROM sediment_observatory)
    GROUP BY _site
),
bounds AS (
    SELECT habitat, _site, CASE WHEN b IN ('', 'nan', 'NA', 'ΝΑ', chr(0)) THEN NULL ELSE b END AS bound
    FROM (SELECT *, regexp_replace(bound_raw, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS b
          FROM first_rows)
),
samples AS (
    SELECT 'water' AS habitat, 'ws' AS "table", _row, _site, depth FROM water_sampling
    UNION ALL
    SELECT 'sediment', 'ss', _row, _site, depth FROM sediment_sampling
),
d AS (
    SELECT *, CASE WHEN v IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE v END AS value
    FROM (SELECT *, regexp_replace(depth, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS v
          FROM samples)
)
SELECT 'illegal depth' AS diagnosis, d."table", 'depth' AS "column", CAST(d._row AS BIGINT) AS "row", d.value,
       'depth must be less than or equal to tot_depth_water_col (' || b.bound || ')' AS extended_diagnosis,
       CAST(NULL AS VARCHAR) AS repair
FROM d JOIN bounds b ON b.habitat = d.habitat AND b._site = d._site
WHERE regexp_full_match(d.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(b.bound, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND CAST(d.value AS DOUBLE) > CAST(b.bound AS DOUBLE)
