WITH ${nearest_cell},
t2m AS (
    SELECT DISTINCT run_date, lat, lon, valid_time, value - 273.15 AS air_c
    FROM weather_grid WHERE variable = 't2m' AND value IS NOT NULL
)
SELECT n.station, n.run_date, t.valid_time, t.air_c,
       CASE WHEN starts_with(n.station, 'WX0_') THEN 1.862667 + 0.936899 * t.air_c
            WHEN starts_with(n.station, 'WX1_') THEN 1.330211 + 0.909713 * t.air_c
            WHEN starts_with(n.station, 'WX2_') THEN -0.88564 + 1.01585 * t.air_c
            WHEN starts_with(n.station, 'WX3_') THEN 0.388231 + 0.980154 * t.air_c END AS water_c
FROM nearest n JOIN wx USING (station) JOIN t2m t USING (run_date, lat, lon)
