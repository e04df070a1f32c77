WITH runs AS (SELECT DISTINCT run_date FROM reach_forecasts),
texts AS (SELECT lake, series, kind, trim(date_text) AS d, trim(value_text) AS v FROM operations_history),
entries AS (
    SELECT lake, series, kind,
           CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(d AS DATE)
                WHEN regexp_full_match(d, '\d{2}-[A-Za-z]{3}-\d{2}') THEN CAST(try_strptime(
                    left(d, 7) || CASE WHEN right(d, 2) >= '69' THEN '19' ELSE '20' END || right(d, 2), '%d-%b-%Y') AS DATE)
           END AS date,
           CASE WHEN kind = 'flag' THEN CASE v WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 END
                WHEN regexp_full_match(v, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(v AS DOUBLE) END AS value
    FROM texts
),
usable AS (SELECT * FROM entries WHERE date IS NOT NULL AND value IS NOT NULL),
series AS (SELECT DISTINCT lake, series, kind FROM usable),
days AS (
    SELECT s.*, run_date, CAST(unnest(generate_series(run_date + CAST(kind = 'flag' AS INTEGER), run_date + 16, INTERVAL 1 DAY)) AS DATE) AS date
    FROM series s CROSS JOIN runs WHERE kind IN ('daily', 'flag')
),
means AS (
    SELECT d.lake, d.series, d.kind, d.run_date, d.date, avg(u.value) AS mean
    FROM days d LEFT JOIN usable u ON u.lake = d.lake AND u.series = d.series AND u.kind = d.kind AND u.date < d.run_date
         AND month(u.date) = month(d.date) AND day(u.date) = day(d.date)
    GROUP BY ALL
)
SELECT lake, series, kind, run_date, date, CASE WHEN kind = 'daily' THEN mean WHEN mean > 0.5 THEN 1 WHEN mean <= 0.5 THEN 0 END AS value
FROM means WHERE kind = 'flag' OR mean IS NOT NULL
UNION ALL
SELECT lake, series, kind, run_date, make_date(year(run_date), month(date), 1) AS date, avg(value) AS value
FROM usable u CROSS JOIN runs
WHERE kind = 'monthly' AND NOT EXISTS (
    SELECT 1 FROM usable o WHERE o.lake = u.lake AND o.series = u.series AND o.kind = u.kind AND year(o.date) = year(run_date))
GROUP BY ALL
