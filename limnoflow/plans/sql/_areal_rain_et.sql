areal AS (
    SELECT w.lake, sd.parameter, sd.date, avg(coalesce(sd.value, 0)) AS value_in, count(*) AS n_stations
    FROM sd JOIN station_sites w ON w.station = sd.station AND w.kind = 'weather'
    WHERE sd.parameter IN ('RAIN', 'ETPI') AND sd.n_rows > 0
    GROUP BY ALL
)
