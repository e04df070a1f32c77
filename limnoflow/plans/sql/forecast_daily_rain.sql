WITH ${nearest_cell},
tp AS (SELECT DISTINCT run_date, lat, lon, valid_time, value FROM weather_grid WHERE variable = 'tp'),
inc AS (SELECT *, value - lag(value) OVER (PARTITION BY run_date, lat, lon ORDER BY valid_time) AS d FROM tp),
rain AS (SELECT run_date, lat, lon, valid_time, CASE WHEN d < 0 THEN 0 ELSE d END * 1000 AS rain_mm FROM inc)
SELECT n.station, n.run_date, CAST(r.valid_time AS DATE) AS date, sum(r.rain_mm) AS mm,
       (0.1853 + 0.7247 * sum(r.rain_mm)) * 0.0393701 AS rain_in
FROM nearest n JOIN wx USING (station) JOIN rain r USING (run_date, lat, lon)
WHERE r.rain_mm IS NOT NULL
GROUP BY ALL
