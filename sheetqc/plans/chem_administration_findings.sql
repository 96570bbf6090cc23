-- Measured chem_administration cells that, normalised, do not match ^(CHEBI:\d{5}\s+\d{4}-\d{2}-\d{2};?\s*)+$ as a whole.
WITH m AS (
    SELECT 'wm' AS "table", _row, CASE WHEN regexp_replace(chem_administration, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(chem_administration, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS v FROM water_measured
    UNION ALL
    SELECT 'sm', _row, CASE WHEN regexp_replace(chem_administration, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(chem_administration, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END FROM sediment_measured
)
SELECT 'chem_administration error' AS diagnosis, "table", 'chem_administration' AS "column", CAST(_row AS BIGINT) AS "row", v AS value,
       'chem_administration should be a list of CHEBI:nnnnn YYYY-MM-DD items' AS extended_diagnosis, CAST(NULL AS VARCHAR) AS repair
FROM m
WHERE v IS NOT NULL AND NOT regexp_matches(v, '^(CHEBI:\d{5}\s+\d{4}-\d{2}-\d{2};?\s*)+$')
