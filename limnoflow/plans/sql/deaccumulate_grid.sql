WITH s AS (
    SELECT run_date, lat, lon, valid_time, max(value) AS value
    FROM weather_grid WHERE variable = 'tp' GROUP BY ALL
)
SELECT run_date, lat, lon, valid_time,
       CASE WHEN inc < 0 THEN 0 ELSE inc END AS increment_m,
       CASE WHEN inc < 0 THEN 0 ELSE inc END * 1000 AS rain_mm
FROM (SELECT *, value - lag(value) OVER (PARTITION BY run_date, lat, lon ORDER BY valid_time) AS inc FROM s)
