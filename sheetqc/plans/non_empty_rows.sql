-- Rows of the six sheets that keep at least one value after normalisation, with their row
-- number and site unchanged.
WITH normalized AS (
WITH cells AS (
    SELECT 'ws' AS "table", _row, name AS "column", value
    FROM (SELECT * EXCLUDE (_site, _loaded_at) FROM water_sampling)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_row))))
    UNION ALL
    SELECT 'ss' AS "table", _row, name AS "column", value
    FROM (SELECT * EXCLUDE (_site, _loaded_at) FROM sediment_sampling)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_row))))
    UNION ALL
    SELECT 'wm' AS "table", _row, name AS "column", value
    FROM (SELECT * EXCLUDE (_site, _loaded_at) FROM water_measured)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_row))))
    UNION ALL
    SELECT 'sm' AS "table", _row, name AS "column", value
    FROM (SELECT * EXCLUDE (_site, _loaded_at) FROM sediment_measured)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_row))))
    UNION ALL
    SELECT 'wo' AS "table", _row, name AS "column", value
    FROM (SELECT * EXCLUDE (_site) FROM water_observatory)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_row))))
    UNION ALL
    SELECT 'so' AS "table", _row, name AS "column", value
    FROM (SELECT * EXCLUDE (_site) FROM sediment_observatory)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_row))))
),
stripped AS (
    SELECT "table", _row, "column", regexp_replace(value, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s FROM cells
)
SELECT "table", CAST(_row AS BIGINT) AS _row, "column",
       CASE WHEN s IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE s END AS out
FROM stripped
),
kept AS (
    SELECT "table", _row FROM normalized GROUP BY "table", _row HAVING count(out) > 0
),
sites AS (
    SELECT 'ws' AS "table", _row, _site FROM water_sampling
    UNION ALL
    SELECT 'ss' AS "table", _row, _site FROM sediment_sampling
    UNION ALL
    SELECT 'wm' AS "table", _row, _site FROM water_measured
    UNION ALL
    SELECT 'sm' AS "table", _row, _site FROM sediment_measured
    UNION ALL
    SELECT 'wo' AS "table", _row, _site FROM water_observatory
    UNION ALL
    SELECT 'so' AS "table", _row, _site FROM sediment_observatory
)
SELECT k."table", CAST(k._row AS BIGINT) AS _row, s._site
FROM kept k JOIN sites s ON s."table" = k."table" AND s._row = k._row
