-- Sediment sampling cells of comm_samp that, stripped of edge white space and not a missing
-- token, are not exactly one of micro, meio, macro, blank.
WITH n AS (
    SELECT _row, regexp_replace(comm_samp, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS v
    FROM sediment_sampling
)
SELECT 'comm_samp error' AS diagnosis, 'ss' AS "table", 'comm_samp' AS "column", CAST(_row AS BIGINT) AS "row",
       v AS value, 'comm_samp should be one of micro, meio, macro, blank' AS extended_diagnosis,
       CAST(NULL AS VARCHAR) AS repair
FROM n
WHERE v IS NOT NULL AND v NOT IN ('', 'nan', 'NA', 'ΝΑ') AND v NOT IN ('micro', 'meio', 'macro', 'blank')
