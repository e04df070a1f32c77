WITH ${extended},
areas AS (
    SELECT DISTINCT lake, 'lake' AS area, station FROM station_sites WHERE kind = 'lake_wq' AND lake IS NOT NULL
    UNION
    SELECT DISTINCT lake, unnest(zones) AS area, station FROM station_sites WHERE kind = 'lake_wq' AND lake IS NOT NULL
)
SELECT a.lake, a.area, e.test_number AS method, e.run_date, e.date, avg(e.value) AS chla
FROM extended e JOIN areas a ON a.station = e.station
WHERE e.test_number IN (61, 179) AND e.value IS NOT NULL AND a.area IS NOT NULL
GROUP BY ALL
