${station_daily},
wb_q AS (
    SELECT s.lake, s.role, CAST(g AS DATE) AS date, coalesce(d.value, 0) AS q
    FROM structures s CROSS JOIN generate_series(DATE '2009-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(g)
    LEFT JOIN d ON d.station = s.station AND d.parameter = 'FLOW' AND d.date = CAST(g AS DATE)
),
wb_a AS (
    SELECT lake, date,
        sum(CASE role WHEN 'direct' THEN q WHEN 'culvert' THEN greatest(q, 0)
                      WHEN 'reversible' THEN greatest(-q, 0) ELSE 0 END) * (0.0283168466 * 86400) AS inflow_cmd,
        sum(CASE WHEN role IN ('reversible', 'withdrawal') THEN greatest(q, 0) ELSE 0 END) * (0.0283168466 * 86400) AS outflow_cmd,
        sum(CASE WHEN role = 'withdrawal' THEN greatest(q, 0) ELSE 0 END) * (0.0283168466 * 86400) AS withdrawal_cmd
    FROM wb_q GROUP BY lake, date
),
wb AS (
    SELECT lake, date, inflow_cmd, outflow_cmd, withdrawal_cmd, inflow_cmd - withdrawal_cmd AS netflow_cmd,
       (inflow_cmd - withdrawal_cmd) / 1233.48 AS netflow_acft
FROM wb_a
)
