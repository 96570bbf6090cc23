-- Person pairs whose ORCID is present and whose name is missing after normalisation; the
-- finding is on the ORCID column.
WITH raw AS (
    SELECT 'ws' AS "table", _row, 'other_person_orcid' AS o, other_person_orcid AS ov, other_person AS nv FROM water_sampling
    UNION ALL SELECT 'ws', _row, 'sampl_person_orcid', sampl_person_orcid, sampl_person FROM water_sampling
    UNION ALL SELECT 'ws', _row, 'store_person_orcid', store_person_orcid, store_person FROM water_sampling
    UNION ALL SELECT 'ss', _row, 'other_person_orcid', other_person_orcid, other_person FROM sediment_sampling
    UNION ALL SELECT 'ss', _row, 'sampl_person_orcid', sampl_person_orcid, sampl_person FROM sediment_sampling
    UNION ALL SELECT 'ss', _row, 'store_person_orcid', store_person_orcid, store_person FROM sediment_sampling
    UNION ALL SELECT 'wo', _row, 'contact_orcid', contact_orcid, contact_name FROM water_observatory
    UNION ALL SELECT 'so', _row, 'contact_orcid', contact_orcid, contact_name FROM sediment_observatory
),
s AS (
    SELECT "table", _row, o,
        regexp_replace(ov, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ov,
        regexp_replace(nv, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS nv
    FROM raw
)
SELECT 'orcid error' AS diagnosis, "table", o AS "column", CAST(_row AS BIGINT) AS "row", ov AS value,
       'no person name was provided for this orcid' AS extended_diagnosis, CAST(NULL AS VARCHAR) AS repair
FROM s
WHERE ov IS NOT NULL AND ov NOT IN ('', 'nan', 'NA', 'ΝΑ') AND (nv IS NULL OR nv IN ('', 'nan', 'NA', 'ΝΑ'))
