WITH ${station_daily},
v AS (SELECT w.lake, d.station, d.date, d.value FROM d JOIN station_sites w ON w.station = d.station AND w.kind = 'weather'
      WHERE d.parameter = 'WNDS'),
wind AS (
    SELECT lake, date, avg(value) * 0.44704 AS u FROM v GROUP BY lake, date
    HAVING max(CASE WHEN starts_with(station, 'WX0_') THEN 1 ELSE 0 END) = 1
)
SELECT lake, date, 10 * 1.293 * 0.001 * (0.75 + 0.067 * u) * u * u AS wind_stress,
       0.41 * 0.41 * 10 * 1.293 * 0.001 * (0.75 + 0.067 * u) * u * u AS current_stress
FROM wind
