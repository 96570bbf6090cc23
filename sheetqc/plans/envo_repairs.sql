-- Every filled ENVO term-list cell, with the URI list proposed when every ';' item holds
-- '[ENVO' and the text after its last '[ENVO', less the first and last character, is ASCII digits.
WITH t AS (
    SELECT 'ws' AS "table", _row, 'env_material' AS "column", CASE WHEN regexp_replace(env_material, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(env_material, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS v FROM water_sampling
    UNION ALL SELECT 'ss', _row, 'env_material', CASE WHEN regexp_replace(env_material, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(env_material, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END FROM sediment_sampling
    UNION ALL SELECT 'wo', _row, 'env_broad_biome', CASE WHEN regexp_replace(env_broad_biome, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(env_broad_biome, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END FROM water_observatory
    UNION ALL SELECT 'so', _row, 'env_broad_biome', CASE WHEN regexp_replace(env_broad_biome, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(env_broad_biome, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END FROM sediment_observatory
    UNION ALL SELECT 'wo', _row, 'env_local', CASE WHEN regexp_replace(env_local, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(env_local, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END FROM water_observatory
    UNION ALL SELECT 'so', _row, 'env_local', CASE WHEN regexp_replace(env_local, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(env_local, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END FROM sediment_observatory
),
items AS (
    SELECT *, list_transform(string_split(v, ';'), lambda i: CASE WHEN contains(regexp_replace(i, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[ENVO')
        THEN substr(string_split(regexp_replace(i, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[ENVO')[-1], 2, greatest(length(string_split(regexp_replace(i, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[ENVO')[-1]) - 2, 0)) END) AS acc
    FROM t WHERE v IS NOT NULL
)
SELECT 'envo term error' AS diagnosis, "table", "column", CAST(_row AS BIGINT) AS "row", v AS value,
       'envo term should be a list of URIs' AS extended_diagnosis,
       CASE WHEN list_bool_and(list_transform(acc, lambda a: coalesce(regexp_full_match(a, '[0-9]+'), false)))
            THEN array_to_string(list_transform(acc, lambda a: 'http://purl.obolibrary.org/obo/ENVO_' || a), ';')
       END AS repair
FROM items
