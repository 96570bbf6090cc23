-- Sampling rows where exactly one of tax_id and scientific_name is present after normalisation;
-- the finding is on the present column.
WITH raw AS (
    SELECT 'ws' AS "table", _row, tax_id, scientific_name FROM water_sampling
    UNION ALL
    SELECT 'ss', _row, tax_id, scientific_name FROM sediment_sampling
),
s AS (
    SELECT "table", _row,
        regexp_replace(tax_id, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t,
        regexp_replace(scientific_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS n
    FROM raw
),
v AS (
    SELECT "table", _row,
        CASE WHEN t IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE t END AS t,
        CASE WHEN n IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE n END AS n
    FROM s
)
SELECT 'taxon pairing error' AS diagnosis, "table", 'tax_id' AS "column", CAST(_row AS BIGINT) AS "row", t AS value,
       'tax_id is given without scientific_name' AS extended_diagnosis, CAST(NULL AS VARCHAR) AS repair
FROM v WHERE t IS NOT NULL AND n IS NULL
UNION ALL
SELECT 'taxon pairing error', "table", 'scientific_name', CAST(_row AS BIGINT), n,
       'scientific_name is given without tax_id', CAST(NULL AS VARCHAR)
FROM v WHERE n IS NOT NULL AND t IS NULL
