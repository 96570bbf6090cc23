-- Each sampling row with its cut-off flag (leading YYYY-MM-DD on or after 2024-01-01) and its
-- collection_date after masking ('' when blanked).
WITH s AS (
    SELECT 'ws' AS "table", _row, collection_date FROM water_sampling
    UNION ALL
    SELECT 'ss', _row, collection_date FROM sediment_sampling
),
f AS (
    SELECT *, coalesce(
        regexp_full_match(substr(collection_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND substr(collection_date, 1, 4) <> '0000'
        AND try_strptime(substr(collection_date, 1, 10), '%Y-%m-%d') >= TIMESTAMP '2024-01-01', false) AS blanked
    FROM s
)
SELECT "table", CAST(_row AS BIGINT) AS _row, blanked,
       CASE WHEN blanked THEN '' ELSE collection_date END AS collection_date
FROM f
