-- Each sampling row's 1-based position among its site's rows in _row order.
SELECT 'ws' AS "table", _site, CAST(_row AS BIGINT) AS _row,
       CAST(row_number() OVER (PARTITION BY _site ORDER BY _row) AS BIGINT) AS pos
FROM water_sampling
UNION ALL
SELECT 'ss', _site, CAST(_row AS BIGINT),
       CAST(row_number() OVER (PARTITION BY _site ORDER BY _row) AS BIGINT)
FROM sediment_sampling
