WITH ${lab_interpolated},
members AS (
    SELECT s.lake, s.station, 'lake' AS area FROM station_sites s WHERE s.kind = 'lake_wq' AND s.lake IS NOT NULL
    UNION ALL
    SELECT s.lake, s.station, unnest(s.zones) AS area FROM station_sites s WHERE s.kind = 'lake_wq' AND s.lake IS NOT NULL
),
means AS (
    SELECT m.lake, m.area, i.date,
           avg(i.value) FILTER (WHERE i.test_number = 20) AS nh4,
           avg(i.value) FILTER (WHERE i.test_number = 18) AS no
    FROM interp i JOIN members m ON m.station = i.station
    WHERE i.test_number IN (20, 18) AND i.value IS NOT NULL
    GROUP BY ALL
)
SELECT lake, area, date, (coalesce(nh4, 0) + coalesce(no, 0)) * 1000 AS din_mgm3
FROM means WHERE nh4 IS NOT NULL OR no IS NOT NULL
