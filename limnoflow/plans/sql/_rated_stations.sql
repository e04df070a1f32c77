rated AS (
    SELECT 'P' AS nutrient, station, lake, reach_id, p_a AS a, p_b AS b FROM structures
    WHERE reach_id IS NOT NULL AND p_a IS NOT NULL AND p_b IS NOT NULL
    UNION ALL
    SELECT 'N' AS nutrient, station, lake, reach_id, n_a AS a, n_b AS b FROM structures
    WHERE reach_id IS NOT NULL AND n_a IS NOT NULL AND n_b IS NOT NULL
),
rated_loads AS (
    SELECT r.nutrient, r.station, r.lake, m.run_date, m.member, m.date,
           CASE WHEN m.flow_cmd >= 1 THEN exp(r.a * pow(ln(m.flow_cmd + 1e-8), r.b)) END AS load
    FROM mf m JOIN rated r USING (reach_id)
)
