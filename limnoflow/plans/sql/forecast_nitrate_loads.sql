WITH ${member_flows}, ${extended},
inflows AS (
    SELECT lake, station, reach_id, sampler FROM structures
    WHERE sampler IS NOT NULL AND reach_id IS NOT NULL AND NOT starts_with(structure, 'G135-')
),
members AS (SELECT CAST(range + 1 AS INTEGER) AS member FROM range(51)),
skeleton AS (
    SELECT f.*, r.run_date, k.member,
           CAST(unnest(generate_series(r.run_date, r.run_date + 15, INTERVAL 1 DAY)) AS DATE) AS date
    FROM inflows f CROSS JOIN horizon_runs r CROSS JOIN members k
),
loads AS (
    SELECT k.lake, k.station, k.run_date, k.member, k.date, m.flow_cmd * e.value * 1000 AS load_mg
    FROM skeleton k
    LEFT JOIN mf m ON m.reach_id = k.reach_id AND m.run_date = k.run_date AND m.member = k.member AND m.date = k.date
    LEFT JOIN extended e ON e.station = k.sampler AND e.test_number = 18 AND e.run_date = k.run_date AND e.date = k.date
)
SELECT * FROM loads
UNION ALL
SELECT lake, 'total' AS station, run_date, member, date, coalesce(sum(load_mg), 0) AS load_mg FROM loads GROUP BY ALL
