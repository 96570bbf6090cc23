-- Each sampling row with its site's context: the normalised site id and total water-column
-- depth of the site's observatory row with the lowest _row (NULL when the site has none).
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
    SELECT habitat, _site,
        CASE WHEN site_id IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE site_id END AS site_id,
        CASE WHEN depth IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE depth END AS depth
    FROM stripped
),
samples AS (
    SELECT 'water' AS habitat, 'ws' AS "table", _row, _site FROM water_sampling
    UNION ALL
    SELECT 'sediment', 'ss', _row, _site FROM sediment_sampling
)
SELECT s."table", CAST(s._row AS BIGINT) AS _row, c.site_id, c.depth AS tot_depth
FROM samples s LEFT JOIN contexts c ON c.habitat = s.habitat AND c._site = s._site
