WITH ${station_daily},
${lake_storage},
${areal_rain_et},
vol AS (
    SELECT a.lake, a.parameter, a.date, a.value_in / 12 * s.area_acres AS volume_acft
    FROM areal a JOIN storage s ON s.lake = a.lake AND s.date = a.date
    WHERE s.area_acres IS NOT NULL
),
first_day AS (SELECT lake, parameter, min(date) AS d0 FROM vol GROUP BY ALL)
SELECT * FROM vol
UNION ALL SELECT lake, parameter, CAST(d0 - INTERVAL 2 DAY AS DATE), 0.0 FROM first_day
UNION ALL SELECT lake, parameter, CAST(d0 - INTERVAL 1 DAY AS DATE), 0.0 FROM first_day
