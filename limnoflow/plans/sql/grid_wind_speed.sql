SELECT run_date, lat, lon, valid_time, sqrt(u * u + v * v) AS speed,
       4.1868 + 0.4167 * sqrt(u * u + v * v) AS calibrated
FROM (SELECT run_date, lat, lon, valid_time,
             max(value) FILTER (WHERE variable = 'u10') AS u, max(value) FILTER (WHERE variable = 'v10') AS v
      FROM weather_grid WHERE variable IN ('u10', 'v10') GROUP BY ALL)
WHERE u IS NOT NULL AND v IS NOT NULL
