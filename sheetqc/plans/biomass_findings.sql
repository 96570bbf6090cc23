-- Measured biomass cells that, normalised, do not match ^(.+\s+\d+\.?\d*E?[-|+]?\d*;?\s*)+$ as a whole.
WITH m AS (
    SELECT 'wm' AS "table", _row, CASE WHEN regexp_replace(biomass, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(biomass, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS v FROM water_measured
    UNION ALL
    SELECT 'sm', _row, CASE WHEN regexp_replace(biomass, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(biomass, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END FROM sediment_measured
)
SELECT 'biomass error' AS diagnosis, "table", 'biomass' AS "column", CAST(_row AS BIGINT) AS "row", v AS value,
       'biomass should be a list of label number items' AS extended_diagnosis, CAST(NULL AS VARCHAR) AS repair
FROM m
WHERE v IS NOT NULL AND NOT regexp_matches(v, '^(.+\s+\d+\.?\d*E?[-|+]?\d*;?\s*)+$')
