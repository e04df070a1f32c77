WITH ${nearest_cell}
SELECT station, run_date, lat, lon, distance_km FROM nearest
