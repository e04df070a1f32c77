WITH parsed AS (
    SELECT *, trim(collected) AS t FROM lab_results
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY collected) = 1
),
timed AS (
    SELECT *,
      CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(t, '\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d{2}') THEN try_strptime(t, '%d-%b-%Y %H:%M')
           WHEN regexp_full_match(t, '\d{1,2}-[A-Za-z]{3}-\d{2}') THEN try_strptime(
                substr(t, 1, length(t) - 2)
                || CAST((CASE WHEN CAST(right(t, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END)
                        + CAST(right(t, 2) AS INTEGER) AS VARCHAR), '%d-%b-%Y')
      END AS ts,
      CASE WHEN regexp_full_match(trim(sig_fig_value), '[+-]?(\d+(\.\d*)?|\.\d+)')
           THEN TRY_CAST(trim(sig_fig_value) AS DOUBLE) END AS num
    FROM parsed
),
daily0 AS (
    SELECT station, test_number, CAST(ts AS DATE) AS date, avg(num) AS value,
           arg_min(trim(units), (ts, result_id)) AS unit, count(*) AS n_results
    FROM timed WHERE ts IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT *, CAST(date_diff('day', min(date) OVER s, date) + day(min(date) OVER s) AS INTEGER) AS days
    FROM daily0 WINDOW s AS (PARTITION BY station, test_number)
),
cnt AS (SELECT *, count(*) OVER (PARTITION BY station, test_number) AS n FROM daily),
v AS (SELECT station, test_number, date, value FROM cnt WHERE n >= 10 AND value IS NOT NULL AND value >= 0),
seg AS (SELECT *, lead(date) OVER w AS nd, lead(value) OVER w AS nv
        FROM v WINDOW w AS (PARTITION BY station, test_number ORDER BY date)),
ex AS (SELECT station, test_number, date, value, nd, nv,
              CAST(unnest(generate_series(date, coalesce(nd - 1, date), INTERVAL 1 DAY)) AS DATE) AS day
       FROM seg)
SELECT station, test_number, day AS date,
       CASE WHEN day = date THEN value
            ELSE value + (nv - value) * date_diff('day', date, day) / date_diff('day', date, nd) END AS value,
       day = date AS is_observed
FROM ex
