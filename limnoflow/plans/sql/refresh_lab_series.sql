WITH ${lab_times},
arrived AS (SELECT t.*, d.delivered_on FROM timed t JOIN lab_deliveries d USING (result_id) WHERE ts IS NOT NULL),
days AS (
    SELECT station, test_number, delivered_on, CAST(ts AS DATE) AS date, avg(num) AS value,
           arg_min(trim(units), (ts, result_id)) AS unit, count(*) AS n_results
    FROM arrived GROUP BY ALL
),
deliveries AS (SELECT station, test_number, delivered_on, max(date) AS last FROM days GROUP BY ALL),
marks AS (
    SELECT station, test_number, delivered_on,
           max(last) OVER (PARTITION BY station, test_number ORDER BY delivered_on
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM deliveries
),
stored AS (
    SELECT days.* FROM days JOIN marks USING (station, test_number, delivered_on)
    WHERE mark IS NULL OR date > mark
)
SELECT station, test_number, date, value, unit, n_results,
       CAST(date_diff('day', min(date) OVER s, date) + day(min(date) OVER s) AS INTEGER) AS days
FROM stored WINDOW s AS (PARTITION BY station, test_number)
