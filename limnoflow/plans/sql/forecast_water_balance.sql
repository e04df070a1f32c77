WITH ${member_flows},
sides AS (
    SELECT lake, reach_id,
           max(CASE WHEN role IN ('direct', 'culvert') THEN 1 ELSE 0 END) AS is_in,
           max(CASE WHEN role IN ('reversible', 'withdrawal') THEN 1 ELSE 0 END) AS is_out
    FROM structures WHERE reach_id IS NOT NULL GROUP BY ALL
)
SELECT s.lake, m.run_date, m.member, m.date,
       coalesce(sum(m.flow_cmd) FILTER (WHERE s.is_in = 1), 0) AS inflow_cmd,
       coalesce(sum(m.flow_cmd) FILTER (WHERE s.is_out = 1), 0) AS outflow_cmd,
       coalesce(sum(m.flow_cmd) FILTER (WHERE s.is_in = 1), 0) AS netflow_cmd
FROM mf m JOIN sides s USING (reach_id)
WHERE s.is_in = 1 OR s.is_out = 1
GROUP BY ALL
