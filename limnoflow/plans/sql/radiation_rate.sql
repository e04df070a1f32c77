WITH s AS (
    SELECT run_date, lat, lon, valid_time, max(value) AS value
    FROM weather_grid WHERE variable = 'ssrd' GROUP BY ALL
)
SELECT run_date, lat, lon, valid_time,
       (value - lag(value) OVER w) / date_diff('second', lag(valid_time) OVER w, valid_time) / 1000 AS rate_kw
FROM s
WINDOW w AS (PARTITION BY run_date, lat, lon ORDER BY valid_time)
