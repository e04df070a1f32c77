${lab_times},
lab_day AS (
    SELECT station, test_number, CAST(ts AS DATE) AS date, avg(num) AS value
    FROM timed WHERE ts IS NOT NULL GROUP BY ALL
),
lab_cnt AS (SELECT *, count(*) OVER (PARTITION BY station, test_number) AS n FROM lab_day),
lab_valid AS (SELECT station, test_number, date, value FROM lab_cnt WHERE n >= 10 AND value IS NOT NULL AND value >= 0),
lab_seg AS (SELECT *, lead(date) OVER w AS nd, lead(value) OVER w AS nv
            FROM lab_valid WINDOW w AS (PARTITION BY station, test_number ORDER BY date)),
lab_ex AS (SELECT station, test_number, date, value, nd, nv,
                  CAST(unnest(generate_series(date, coalesce(nd - 1, date), INTERVAL 1 DAY)) AS DATE) AS day
           FROM lab_seg),
interp AS (
    SELECT station, test_number, day AS date,
           CASE WHEN day = date THEN value
                ELSE value + (nv - value) * date_diff('day', date, day) / date_diff('day', date, nd) END AS value,
           day = date AS is_observed
    FROM lab_ex
)
