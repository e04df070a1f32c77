WITH ${span_flow},
grp AS (
    SELECT q.lake, q.date, q.q,
           CASE WHEN starts_with(q.structure, 'G351-') OR starts_with(q.structure, 'G354-') THEN 'marsh'
                WHEN starts_with(q.structure, 'G352-') OR starts_with(q.structure, 'K8.441-') THEN 'canal' END AS grp
    FROM q
),
s AS (
    SELECT lake, grp, date, sum(greatest(q, 0)) * (0.0283168466 * 86400) * 35.3147 / 86400 AS release_cfs
    FROM grp WHERE grp IS NOT NULL GROUP BY ALL
)
SELECT lake, grp, date, release_cfs, release_cfs * 1.9835 AS release_acft FROM s
