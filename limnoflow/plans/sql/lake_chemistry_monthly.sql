WITH ${lab_interpolated},
li AS (
    SELECT s.lake, i.station, i.test_number, i.date, i.value
    FROM interp i JOIN station_sites s ON s.station = i.station AND s.kind = 'lake_wq' AND s.lake IS NOT NULL
    WHERE i.test_number IN (25, 20, 18, 8, 61, 179)
),
chem AS (
    SELECT lake, test_number, date, avg(value) AS value
    FROM li
    WHERE test_number <> 8 OR date BETWEEN DATE '2009-01-01' AND DATE '2025-06-30'
    GROUP BY ALL
    HAVING max(CASE WHEN starts_with(station, 'LW00-') AND value IS NOT NULL THEN 1 ELSE 0 END) = 1
),
lm AS (SELECT lake, test_number, last_day(date) AS month_end, avg(value) AS mean FROM chem GROUP BY ALL),
sm AS (SELECT lake, station, test_number, last_day(date) AS month_end, avg(value) AS sm FROM li GROUP BY ALL),
env AS (SELECT lake, test_number, month_end, min(sm) AS lo, max(sm) AS hi FROM sm GROUP BY ALL)
SELECT lm.lake, lm.test_number, lm.month_end, lm.mean,
       least(lm.mean, coalesce(env.lo, lm.mean)) AS env_min, greatest(lm.mean, coalesce(env.hi, lm.mean)) AS env_max
FROM lm LEFT JOIN env USING (lake, test_number, month_end)
