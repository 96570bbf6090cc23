-- Distinct tax ids of sampling rows with both tax_id and scientific_name present after
-- normalisation that have no stored page, each with its percent-encoded request URL.
WITH raw AS (
    SELECT tax_id, scientific_name FROM water_sampling
    UNION ALL
    SELECT tax_id, scientific_name FROM sediment_sampling
),
s AS (
    SELECT regexp_replace(tax_id, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t,
           regexp_replace(scientific_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS n
    FROM raw
),
keys AS (
    SELECT DISTINCT t AS key FROM s
    WHERE t IS NOT NULL AND t NOT IN ('', 'nan', 'NA', 'ΝΑ') AND n IS NOT NULL AND n NOT IN ('', 'nan', 'NA', 'ΝΑ')
)
SELECT key, 'https://www.ncbi.nlm.nih.gov/Taxonomy/Browser/wwwtax.cgi?id=' || url_encode(key) AS url
FROM keys
WHERE key NOT IN (SELECT key FROM taxon_pages)
