WITH ${span_flow},
${lab_interpolated},
st AS (
    SELECT q.lake, q.station, q.date,
           CASE q.role WHEN 'direct' THEN q.q WHEN 'culvert' THEN greatest(q.q, 0)
                       WHEN 'reversible' THEN greatest(-q.q, 0) ELSE 0 END * (0.0283168466 * 86400)
           * i.value * 1000 AS load_mg
    FROM q JOIN structures s ON s.station = q.station AND s.sampler IS NOT NULL
                              AND NOT starts_with(s.structure, 'G135-')
    LEFT JOIN interp i ON i.station = s.sampler AND i.test_number = 18 AND i.date = q.date
)
SELECT lake, station, date, load_mg FROM st
UNION ALL SELECT lake, 'total', date, coalesce(sum(load_mg), 0) FROM st GROUP BY lake, date
