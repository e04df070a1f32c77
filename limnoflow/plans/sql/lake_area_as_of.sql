WITH ${station_daily},
${lake_storage},
runs AS (SELECT DISTINCT run_date FROM reach_forecasts)
SELECT s.lake, r.run_date, max(s.date) AS as_of_date, arg_max(s.area_acres, s.date) AS area_acres
FROM runs r JOIN storage s ON s.date <= r.run_date
GROUP BY s.lake, r.run_date
