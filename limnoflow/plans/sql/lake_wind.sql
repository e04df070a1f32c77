WITH ${lake_wind}
SELECT lake, date, mean_mph, n_stations FROM wind
