${station_daily},
wind_v AS (SELECT w.lake, d.station, d.date, d.value FROM d JOIN station_sites w ON w.station = d.station AND w.kind = 'weather'
      WHERE d.parameter = 'WNDS'),
wind AS (
    SELECT lake, date, avg(value) AS mean_mph, count(value) AS n_stations
FROM wind_v GROUP BY lake, date
HAVING max(CASE WHEN starts_with(station, 'WX0_') THEN 1 ELSE 0 END) = 1
)
