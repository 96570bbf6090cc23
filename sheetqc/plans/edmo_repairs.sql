-- Every filled organization_edmoid cell, with the URI list proposed when every ';' item,
-- stripped, is an optional sign and ASCII digits (printed as an integer).
WITH o AS (
    SELECT 'wo' AS "table", _row, CASE WHEN regexp_replace(organization_edmoid, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(organization_edmoid, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END AS v FROM water_observatory
    UNION ALL
    SELECT 'so', _row, CASE WHEN regexp_replace(organization_edmoid, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE regexp_replace(organization_edmoid, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') END FROM sediment_observatory
),
items AS (
    SELECT *, list_transform(string_split(v, ';'), lambda i: regexp_replace(i, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS parts FROM o WHERE v IS NOT NULL
)
SELECT 'organization edmoid error' AS diagnosis, "table", 'organization_edmoid' AS "column", CAST(_row AS BIGINT) AS "row",
       v AS value, 'organization edmoid should be a list of URIs' AS extended_diagnosis,
       CASE WHEN list_bool_and(list_transform(parts, lambda i: regexp_full_match(i, '[+-]?[0-9]+')))
            THEN array_to_string(list_transform(parts, lambda i: 'https://edmo.seadatanet.org/report/' || CAST(CAST(i AS HUGEINT) AS VARCHAR)), ';')
       END AS repair
FROM items
