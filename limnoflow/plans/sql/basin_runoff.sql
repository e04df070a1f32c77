WITH ${span_flow},
g AS (
    SELECT s.lake, CASE WHEN starts_with(s.structure, 'G72-') THEN 'a' ELSE 'b' END AS side, s.station
    FROM structures s WHERE starts_with(s.structure, 'G72-') OR starts_with(s.structure, 'G191-')
),
lakes AS (SELECT lake FROM g GROUP BY lake HAVING count(DISTINCT side) = 2),
cal AS (SELECT l.lake, CAST(t AS DATE) AS date
        FROM lakes l, generate_series(DATE '2009-01-01', DATE '2025-06-30', INTERVAL 1 DAY) s(t)),
v AS (
    SELECT cal.lake, cal.date, g.side, d.value
    FROM cal JOIN g ON g.lake = cal.lake
    LEFT JOIN d ON d.station = g.station AND d.parameter = 'FLOW' AND d.date = cal.date
)
SELECT lake, date,
       CASE WHEN count(value) FILTER (WHERE side = 'a') > 0 AND count(value) FILTER (WHERE side = 'b') > 0
            THEN sum(value) END AS basin_cfs
FROM v GROUP BY lake, date
