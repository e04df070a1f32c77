WITH history AS (SELECT * FROM $(prepare_history)),
long AS (
    SELECT * FROM history UNPIVOT INCLUDE NULLS (value FOR input IN (COLUMNS(* EXCLUDE (lake, date))))
),
marked AS (SELECT *, lag(value IS NULL, 1, false) OVER w AS after_gap FROM long WINDOW w AS (PARTITION BY lake, input ORDER BY date)),
gaps AS (
    SELECT *, count(*) FILTER (WHERE value IS NULL AND NOT after_gap) OVER (PARTITION BY lake, input ORDER BY date) AS gap
    FROM marked
)
SELECT lake, input, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
       CASE WHEN count(*) = DATE '2025-06-30' - DATE '2009-01-01' + 1 THEN 'empty'
            WHEN min(date) = DATE '2009-01-01' THEN 'start' WHEN max(date) = DATE '2025-06-30' THEN 'end'
            ELSE 'inside' END AS place
FROM gaps WHERE value IS NULL GROUP BY lake, input, gap
