WITH ${lab_interpolated},
tp AS (
    SELECT s.lake, l.station, l.date, l.value
    FROM lab_day l JOIN station_sites s ON s.station = l.station AND s.kind = 'lake_wq'
    WHERE l.test_number = 25 AND l.value IS NOT NULL
),
anchor AS (SELECT DISTINCT lake, date FROM tp WHERE starts_with(station, 'LW00-')),
lake_mean AS (
    SELECT tp.lake, tp.date, avg(tp.value) AS v FROM tp JOIN anchor USING (lake, date) GROUP BY ALL
)
SELECT lake, last_day(date) AS month_end, avg(v) AS tp_mgl, count(*) AS n_dates
FROM lake_mean GROUP BY ALL
