WITH latest AS (
    SELECT dbkey, reading_time, CAST(reading_time AS DATE) AS date, received_at, value, qualifier,
           site_code, parameter_code, unit_code
    FROM gauge_readings
    QUALIFY row_number() OVER (
        PARTITION BY dbkey, reading_time
        ORDER BY received_at DESC, value DESC NULLS LAST,
                 site_code, parameter_code, unit_code, qualifier) = 1
),
r AS (
    SELECT l.*, coalesce(l.site_code, c.station) AS station,
           CASE WHEN l.value IS NOT NULL AND NOT isnan(l.value)
                     AND coalesce(l.qualifier NOT IN ('M', 'N'), true)
                     AND abs(l.value + 99999) >= 1 THEN l.value END AS masked
    FROM latest l LEFT JOIN series_catalog c USING (dbkey)
    WHERE coalesce(l.site_code, c.station) IS NOT NULL
),
sd AS (
    SELECT station, parameter_code AS parameter, date, avg(masked) AS value,
           count(masked) AS n_counted, count(*) AS n_rows
    FROM r GROUP BY ALL
),
d AS (SELECT station, parameter, date, value FROM sd WHERE n_counted > 0),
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
      FROM obs o FULL JOIN pred p ON o.lake = p.lake AND o.date = p.date)
SELECT * FROM (
    SELECT lake, date,
           CASE WHEN date <= DATE '2020-08-25' AND obs IS NOT NULL THEN obs ELSE pred END AS water_c,
           CASE WHEN date <= DATE '2020-08-25' AND obs IS NOT NULL THEN 'obs' ELSE 'pred' END AS source
    FROM j)
WHERE water_c IS NOT NULL
