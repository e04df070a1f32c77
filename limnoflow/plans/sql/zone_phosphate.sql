WITH ${lab_interpolated},
members AS (
    SELECT s.lake, s.station, unnest(s.zones) AS zone FROM station_sites s WHERE s.kind = 'lake_wq' AND s.lake IS NOT NULL
)
SELECT m.lake, m.zone, i.date, 1000 * avg(i.value) AS op_mgm3
FROM interp i JOIN members m ON m.station = i.station
WHERE i.test_number = 23 AND i.value IS NOT NULL
GROUP BY ALL
