-- The five date-order findings of both sampling sheets: a finding on x when x and y are both
-- whole-text YYYY-MM-DD calendar dates (after stripping edge white space and turning missing
-- tokens into NULL) and x falls before y.
WITH raw AS (
    SELECT 'ws' AS "table", _row, samp_store_date, ship_date, ship_date_seq, arr_date_hq, arr_date_seq FROM water_sampling
    UNION ALL
    SELECT 'ss', _row, samp_store_date, ship_date, ship_date_seq, arr_date_hq, arr_date_seq FROM sediment_sampling
),
stripped AS (
    SELECT "table", _row,
        regexp_replace(samp_store_date, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS samp_store_date,
        regexp_replace(ship_date, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ship_date,
        regexp_replace(ship_date_seq, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS ship_date_seq,
        regexp_replace(arr_date_hq, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS arr_date_hq,
        regexp_replace(arr_date_seq, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS arr_date_seq
    FROM raw
),
unpivoted AS (
    SELECT "table", _row, 'samp_store_date' AS name, samp_store_date AS v FROM stripped
    UNION ALL SELECT "table", _row, 'ship_date', ship_date FROM stripped
    UNION ALL SELECT "table", _row, 'ship_date_seq', ship_date_seq FROM stripped
    UNION ALL SELECT "table", _row, 'arr_date_hq', arr_date_hq FROM stripped
    UNION ALL SELECT "table", _row, 'arr_date_seq', arr_date_seq FROM stripped
),
cells AS (
    SELECT "table", _row, name, CASE WHEN v IN ('', 'nan', 'NA', 'ΝΑ') THEN NULL ELSE v END AS v FROM unpivoted
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(v, 1, 4) <> '0000'
                   THEN CAST(try_strptime(v, '%Y-%m-%d') AS DATE) END AS d
    FROM cells
),
rules(x, y) AS (
    VALUES ('arr_date_hq', 'ship_date'), ('arr_date_seq', 'arr_date_hq'), ('arr_date_seq', 'ship_date_seq'),
           ('ship_date', 'samp_store_date'), ('ship_date_seq', 'ship_date')
)
SELECT r.x || '_after_' || r.y AS diagnosis, a."table", r.x AS "column", CAST(a._row AS BIGINT) AS "row",
       a.v AS value, r.x || ' (' || a.v || ') should not be before ' || r.y || ' (' || b.v || ')' AS extended_diagnosis,
       CAST(NULL AS VARCHAR) AS repair
FROM rules r
JOIN dated a ON a.name = r.x
JOIN dated b ON b.name = r.y AND b."table" = a."table" AND b._row = a._row
WHERE a.d < b.d
