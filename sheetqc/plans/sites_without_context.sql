-- Habitat and site of sampling rows whose context (the site's lowest-_row observatory row) is
-- absent or lacks a site id or total depth after normalisation, with the site's sampling rows.
WITH first_rows AS (
    SELECT 'water' AS habitat, _site, arg_min(struct_pack(site_id := wa_id, depth := tot_depth_water_col), _row) AS ctx
    FROM water_observatory GROUP BY _site
    UNION ALL
    SELECT 'sediment', _site, arg_min(struct_pack(site_id := so_id, depth := tot_depth_water_col), _row)
    FROM sediment_observatory GROUP BY _site
),
stripped AS (
    SELECT habitat, _site,
        regexp_replace(ctx.site_id, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS site_id,
        regexp_replace(ctx.depth, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS depth
    FROM first_rows
),
contexts AS (
    SELECT habitat, _site, true AS present,
        CASE WHEN site_id IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE site_id END AS site_id,
        CASE WHEN depth IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE depth END AS depth
    FROM stripped
),
counts AS (
    SELECT 'water' AS habitat, _site, count(*) AS n FROM water_sampling GROUP BY _site
    UNION ALL
    SELECT 'sediment', _site, count(*) FROM sediment_sampling GROUP BY _site
)
SELECT k.habitat, k._site, c.present IS NULL AS no_context, c.site_id IS NULL AS blank_site_id,
       c.depth IS NULL AS blank_depth, CAST(k.n AS BIGINT) AS sampling_rows
FROM counts k LEFT JOIN contexts c ON c.habitat = k.habitat AND c._site = k._site
WHERE c.present IS NULL OR c.site_id IS NULL OR c.depth IS NULL
