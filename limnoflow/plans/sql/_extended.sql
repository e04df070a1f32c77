${lab_interpolated},
horizon_runs AS (SELECT DISTINCT run_date FROM reach_forecasts),
series AS (SELECT DISTINCT station, test_number FROM interp),
horizon AS (
    SELECT s.station, s.test_number, r.run_date,
           CAST(unnest(generate_series(r.run_date, r.run_date + 15, INTERVAL 1 DAY)) AS DATE) AS date
    FROM series s CROSS JOIN horizon_runs r
),
clim AS (
    SELECT station, test_number, month(date) AS m, day(date) AS d, avg(value) AS clim
    FROM interp GROUP BY ALL
),
hv AS (
    SELECT h.*, i.value AS own, c.clim, coalesce(i.value, c.clim) AS v0,
           date_diff('day', h.run_date, h.date) AS pos
    FROM horizon h
    LEFT JOIN interp i USING (station, test_number, date)
    LEFT JOIN clim c ON c.station = h.station AND c.test_number = h.test_number
                    AND c.m = month(h.date) AND c.d = day(h.date)
),
hn AS (
    SELECT *,
           last_value(CASE WHEN v0 IS NOT NULL THEN pos END IGNORE NULLS) OVER back AS p_pos,
           last_value(v0 IGNORE NULLS) OVER back AS p_v,
           first_value(CASE WHEN v0 IS NOT NULL THEN pos END IGNORE NULLS) OVER ahead AS n_pos,
           first_value(v0 IGNORE NULLS) OVER ahead AS n_v
    FROM hv
    WINDOW back AS (PARTITION BY station, test_number, run_date ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           ahead AS (PARTITION BY station, test_number, run_date ORDER BY date
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
extended AS (
    SELECT station, test_number, run_date, date, value,
           CASE WHEN own IS NOT NULL THEN 'observed' WHEN clim IS NOT NULL THEN 'climatology'
                WHEN value IS NOT NULL THEN 'filled' END AS source
    FROM (SELECT *, CASE WHEN v0 IS NOT NULL THEN v0
                         WHEN p_v IS NULL THEN NULL
                         WHEN n_v IS NULL THEN p_v
                         ELSE p_v + (n_v - p_v) * (pos - p_pos) / (n_pos - p_pos) END AS value
          FROM hn)
)
