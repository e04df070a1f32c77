WITH ${member_flows},
pairs AS (
    SELECT * FROM (VALUES ('west', 'G79-', 'G77-'), ('east', 'G80-', 'G308.C-')) p(canal, down_prefix, lake_prefix)
),
sides AS (
    SELECT DISTINCT s.lake, p.canal,
           CASE WHEN starts_with(s.structure, p.down_prefix) THEN 'down' ELSE 'lake' END AS side, s.reach_id
    FROM structures s JOIN pairs p ON starts_with(s.structure, p.down_prefix) OR starts_with(s.structure, p.lake_prefix)
),
paired AS (SELECT lake, canal FROM sides GROUP BY ALL HAVING count(DISTINCT side) = 2),
per AS (
    SELECT s.lake, s.canal, m.run_date, m.member, m.date,
           coalesce(sum(m.flow_cmd) FILTER (WHERE s.side = 'down'), 0) / (0.0283168466 * 86400) AS down,
           coalesce(sum(m.flow_cmd) FILTER (WHERE s.side = 'lake'), 0) / (0.0283168466 * 86400) AS lk
    FROM sides s JOIN paired USING (lake, canal) JOIN mf m ON m.reach_id = s.reach_id
    GROUP BY ALL
)
SELECT lake, canal, run_date, member, date, greatest(0, down - greatest(lk, 0) + greatest(-lk, 0)) AS runoff_cfs
FROM per
