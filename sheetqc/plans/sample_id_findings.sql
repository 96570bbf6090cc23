-- Sample ids that are missing (on rows with any value) or differ from the id built as
-- MBN_<site id with '_' for spaces>_<characters 3-10 of collection_date without '-'>_<part>_<replicate>,
-- where part is size_frac_up without one trailing '.0' plus 'um' (water) or comm_samp (sediment),
-- every piece normalised and '' when missing, and the site id that of the site's lowest-_row
-- observatory row.
WITH obs AS (
    SELECT 'water' AS habitat, _site, arg_min(coalesce(wa_id, chr(0)), _row) AS site_raw FROM water_observatory GROUP BY _site
    UNION ALL
    SELECT 'sediment', _site, arg_min(coalesce(so_id, chr(0)), _row) FROM sediment_observatory GROUP BY _site
),
sites AS (
    SELECT habitat, _site, CASE WHEN site_raw = chr(0) THEN NULL ELSE CASE WHEN regexp_replace(site_raw, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(site_raw, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END END AS site_id FROM obs
),
water AS (
    SELECT 'water' AS habitat, 'ws' AS "table", _row, _site, CASE WHEN regexp_replace(source_mat_id, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(source_mat_id, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS sid,
        CASE WHEN regexp_replace(collection_date, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(collection_date, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS cd, CASE WHEN regexp_replace(replicate, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(replicate, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS rep,
        regexp_replace(coalesce(CASE WHEN regexp_replace(size_frac_up, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(size_frac_up, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END, ''), '\.0$', '') || 'um' AS part
    FROM water_sampling
),
sediment AS (
    SELECT 'sediment' AS habitat, 'ss' AS "table", _row, _site, CASE WHEN regexp_replace(source_mat_id, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(source_mat_id, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS sid,
        CASE WHEN regexp_replace(collection_date, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(collection_date, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS cd, CASE WHEN regexp_replace(replicate, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(replicate, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS rep, coalesce(CASE WHEN regexp_replace(comm_samp, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(comm_samp, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END, '') AS part
    FROM sediment_sampling
),
cells AS (
    SELECT 'ws' AS "table", _row, value
    FROM (SELECT * EXCLUDE (_site, _loaded_at) FROM water_sampling)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_row))))
    UNION ALL
    SELECT 'ss', _row, value
    FROM (SELECT * EXCLUDE (_site, _loaded_at) FROM sediment_sampling)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (_row))))
),
kept AS (
    SELECT "table", _row FROM cells GROUP BY "table", _row HAVING count(CASE WHEN regexp_replace(value, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(value, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END) > 0
),
rows AS (
    SELECT r.*, 'MBN_' || replace(coalesce(s.site_id, ''), ' ', '_') || '_'
        || replace(substr(coalesce(r.cd, ''), 3, 8), '-', '') || '_' || r.part || '_' || coalesce(r.rep, '') AS expected
    FROM (SELECT * FROM water UNION ALL SELECT * FROM sediment) r
    JOIN kept k ON k."table" = r."table" AND k._row = r._row
    LEFT JOIN sites s ON s.habitat = r.habitat AND s._site = r._site
)
SELECT 'source_mat_id error' AS diagnosis, "table", 'source_mat_id' AS "column", CAST(_row AS BIGINT) AS "row",
       sid AS value, 'source_mat_id should match ^' || expected || '$' AS extended_diagnosis, CAST(NULL AS VARCHAR) AS repair
FROM rows WHERE sid IS NOT NULL AND sid <> expected
UNION ALL
SELECT 'source_mat_id error', "table", 'source_mat_id', CAST(_row AS BIGINT), CAST(NULL AS VARCHAR),
       'source_mat_id is missing', CAST(NULL AS VARCHAR)
FROM rows WHERE sid IS NULL
