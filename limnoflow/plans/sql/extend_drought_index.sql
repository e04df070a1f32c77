WITH pi AS (
    SELECT CAST(try_strptime(week_text, '%Y%m%d') AS DATE) AS week_date, pi_value
    FROM drought_index
    WHERE regexp_full_match(week_text, '\d{8}') AND try_strptime(week_text, '%Y%m%d') IS NOT NULL
),
runs AS (SELECT DISTINCT run_date FROM reach_forecasts),
hist AS (
    SELECT r.run_date, p.week_date AS date, p.pi_value AS v
    FROM runs r JOIN pi p ON p.week_date < r.run_date AND p.pi_value IS NOT NULL
),
ext AS (
    SELECT r.run_date, CAST(r.run_date + k * INTERVAL 1 DAY AS DATE) AS date
    FROM runs r CROSS JOIN range(0, 17) t(k)
),
filled AS (
    SELECT e.run_date, e.date, avg(h.v) AS v
    FROM ext e JOIN hist h ON h.run_date = e.run_date
                           AND month(h.date) = month(e.date) AND day(h.date) = day(e.date)
    GROUP BY ALL
),
pooled AS (SELECT run_date, date, v FROM hist UNION ALL SELECT run_date, date, v FROM filled)
SELECT run_date, date + CAST((5 - dayofweek(date) + 7) % 7 AS INTEGER) AS week_end, avg(v) AS pi
FROM pooled GROUP BY ALL
