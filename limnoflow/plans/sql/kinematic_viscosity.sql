WITH ${station_daily},
obs AS (SELECT s.lake, d.date, avg(d.value) AS obs FROM d JOIN station_sites s ON s.station = d.station
        AND s.kind = 'lake_wq' WHERE d.parameter = 'H2OT' GROUP BY ALL),
pred AS (SELECT s.lake, d.date, avg(CASE
            WHEN starts_with(d.station, 'WX0_') THEN 1.862667 + 0.936899 * d.value
            WHEN starts_with(d.station, 'WX1_') THEN 1.330211 + 0.909713 * d.value
            WHEN starts_with(d.station, 'WX2_') THEN -0.88564 + 1.01585 * d.value
            WHEN starts_with(d.station, 'WX3_') THEN 0.388231 + 0.980154 * d.value END) AS pred
         FROM d JOIN station_sites s ON s.station = d.station AND s.kind = 'weather'
         WHERE d.parameter = 'AIRT' GROUP BY ALL),
j AS (SELECT coalesce(o.lake, p.lake) AS lake, coalesce(o.date, p.date) AS date, o.obs, p.pred
      FROM obs o FULL JOIN pred p ON o.lake = p.lake AND o.date = p.date),
wt AS (
    SELECT * FROM (SELECT lake, date,
                          CASE WHEN date <= DATE '2020-08-25' AND obs IS NOT NULL THEN obs ELSE pred END AS water_c
                   FROM j)
    WHERE water_c IS NOT NULL
)
SELECT lake, date, water_c,
       1.0034e-6 * pow(10, (20 - water_c) / (water_c + 96)
                       * (1.2364 - 1.37e-3 * (20 - water_c) + 5.7e-6 * (20 - water_c) * (20 - water_c))) AS nu_m2s
FROM wt
