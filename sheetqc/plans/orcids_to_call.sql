-- Distinct ORCIDs of person pairs with both ORCID and name present after normalisation that
-- have no status-200 stored response, each with its percent-encoded request URL.
WITH raw AS (
    SELECT other_person_orcid AS o, other_person AS n FROM water_sampling
    UNION ALL SELECT sampl_person_orcid, sampl_person FROM water_sampling
    UNION ALL SELECT store_person_orcid, store_person FROM water_sampling
    UNION ALL SELECT other_person_orcid, other_person FROM sediment_sampling
    UNION ALL SELECT sampl_person_orcid, sampl_person FROM sediment_sampling
    UNION ALL SELECT store_person_orcid, store_person FROM sediment_sampling
    UNION ALL SELECT contact_orcid, contact_name FROM water_observatory
    UNION ALL SELECT contact_orcid, contact_name FROM sediment_observatory
),
s AS (
    SELECT regexp_replace(o, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS o,
           regexp_replace(n, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS n
    FROM raw
),
keys AS (
    SELECT DISTINCT o AS key FROM s
    WHERE o IS NOT NULL AND o NOT IN ('', 'nan', 'NA', 'ΝΑ') AND n IS NOT NULL AND n NOT IN ('', 'nan', 'NA', 'ΝΑ')
)
SELECT key, 'https://pub.orcid.org/v3.0/' || url_encode(key) AS url
FROM keys
WHERE key NOT IN (SELECT key FROM person_responses WHERE status = 200)
