WITH ${lab_interpolated},
samplers AS (SELECT DISTINCT sampler AS station FROM structures WHERE sampler IS NOT NULL),
c AS (
    SELECT i.station, i.date,
           max(i.value) FILTER (WHERE i.test_number = 61) AS c61,
           max(i.value) FILTER (WHERE i.test_number = 179) AS c179
    FROM interp i JOIN samplers USING (station)
    WHERE i.test_number IN (61, 179)
    GROUP BY ALL
)
SELECT station, date, coalesce(c61, c179) AS chla, CASE WHEN c61 IS NOT NULL THEN 61 ELSE 179 END AS source
FROM c WHERE c61 IS NOT NULL OR c179 IS NOT NULL
