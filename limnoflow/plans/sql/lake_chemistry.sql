WITH ${lab_interpolated},
li AS (
    SELECT s.lake, i.station, i.test_number, i.date, i.value
    FROM interp i JOIN station_sites s ON s.station = i.station AND s.kind = 'lake_wq' AND s.lake IS NOT NULL
    WHERE i.test_number IN (25, 23, 20, 18, 8, 61, 179)
)
SELECT lake, test_number, date, avg(value) AS value, count(value) AS n_stations
FROM li
WHERE test_number NOT IN (23, 8) OR date BETWEEN DATE '2009-01-01' AND DATE '2025-06-30'
GROUP BY ALL
HAVING max(CASE WHEN starts_with(station, 'LW00-') AND value IS NOT NULL THEN 1 ELSE 0 END) = 1
