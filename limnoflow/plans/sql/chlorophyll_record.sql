WITH ${lab_interpolated},
li AS (
    SELECT s.lake, i.station, i.test_number, i.date, i.value
    FROM interp i JOIN station_sites s ON s.station = i.station AND s.kind = 'lake_wq' AND s.lake IS NOT NULL
    WHERE i.test_number IN (61, 179)
),
chem AS (
    SELECT lake, test_number, date, avg(value) AS value
    FROM li GROUP BY ALL
    HAVING max(CASE WHEN starts_with(station, 'LW00-') AND value IS NOT NULL THEN 1 ELSE 0 END) = 1
)
SELECT lake, date, value AS chla, test_number AS method
FROM chem
WHERE (test_number = 61 AND date <= DATE '2010-10-19') OR (test_number = 179 AND date > DATE '2010-10-19')
