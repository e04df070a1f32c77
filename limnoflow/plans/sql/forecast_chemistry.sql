WITH runs AS (SELECT DISTINCT run_date FROM reach_forecasts),
history AS (
    SELECT lake, 'phosphate_' || zone AS series, date, op_mgm3 AS value FROM $(zone_phosphate)
    UNION ALL SELECT lake, 'nitrogen_' || area, date, din_mgm3 FROM $(inorganic_nitrogen) WHERE area != 'lake'
    UNION ALL SELECT lake, 'oxygen', date, value FROM $(lake_chemistry) WHERE test_number = 8
),
days AS (
    SELECT lake, series, run_date, CAST(unnest(generate_series(run_date, run_date + 15, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT lake, series FROM history) CROSS JOIN runs
)
SELECT d.lake, d.series, d.run_date, d.date, avg(h.value) AS value
FROM days d LEFT JOIN history h ON h.lake = d.lake AND h.series = d.series AND h.date < d.run_date
     AND month(h.date) = month(d.date) AND day(h.date) = day(d.date)
GROUP BY ALL
