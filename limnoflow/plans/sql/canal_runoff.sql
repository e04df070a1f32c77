WITH ${span_flow},
pairs AS (
    SELECT * FROM (VALUES ('west', 'G79-', 'G77-'), ('east', 'G80-', 'G308.C-')) p(canal, down_prefix, lake_prefix)
),
per AS (
    SELECT p.canal, q.lake, q.date,
           sum(q.q) FILTER (WHERE starts_with(q.structure, p.down_prefix)) AS down,
           sum(q.q) FILTER (WHERE starts_with(q.structure, p.lake_prefix)) AS lk,
           count(*) FILTER (WHERE starts_with(q.structure, p.down_prefix)) AS n_down,
           count(*) FILTER (WHERE starts_with(q.structure, p.lake_prefix)) AS n_lake
    FROM q JOIN pairs p ON starts_with(q.structure, p.down_prefix) OR starts_with(q.structure, p.lake_prefix)
    GROUP BY ALL
)
SELECT lake, canal, date, greatest(0, down - greatest(lk, 0) + greatest(-lk, 0)) AS runoff_cfs
FROM per WHERE n_down > 0 AND n_lake > 0
