WITH rf AS (
    SELECT DISTINCT ON (run_date, reach_id, valid_time) * FROM reach_forecasts
),
m AS (
    SELECT run_date, reach_id, valid_time, CAST(pos + 1 AS VARCHAR) AS series, greatest(flow, 0) AS flow
    FROM (SELECT run_date, reach_id, valid_time,
                 unnest(member_flows[1:51]) AS flow, unnest(range(51)) AS pos
          FROM rf
          WHERE len(member_flows) >= 51 AND len(list_filter(member_flows[1:51], lambda x: x IS NULL OR isnan(x))) = 0)
),
s AS (
    SELECT run_date, reach_id, valid_time, series, greatest(flow, 0) AS flow FROM (
        UNPIVOT (SELECT run_date, reach_id, valid_time, flow_max, flow_75p, flow_avg, flow_med, flow_25p, flow_min
                 FROM rf WHERE flow_max IS NOT NULL AND flow_75p IS NOT NULL AND flow_avg IS NOT NULL
                   AND flow_med IS NOT NULL AND flow_25p IS NOT NULL AND flow_min IS NOT NULL
                   AND NOT (isnan(flow_max) OR isnan(flow_75p) OR isnan(flow_avg) OR isnan(flow_med)
                            OR isnan(flow_25p) OR isnan(flow_min)))
        ON flow_max, flow_75p, flow_avg, flow_med, flow_25p, flow_min INTO NAME series VALUE flow)
)
SELECT run_date, reach_id, series, CAST(valid_time AS DATE) AS date, avg(flow) * 86400 AS flow_cmd
FROM (SELECT * FROM m UNION ALL SELECT * FROM s)
GROUP BY ALL
