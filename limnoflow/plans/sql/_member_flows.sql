rf AS (
    SELECT DISTINCT ON (run_date, reach_id, valid_time) * FROM reach_forecasts
),
mf AS (
    SELECT run_date, reach_id, CAST(pos + 1 AS INTEGER) AS member, CAST(valid_time AS DATE) AS date,
           avg(greatest(flow, 0)) * 86400 AS flow_cmd
    FROM (SELECT run_date, reach_id, valid_time,
                 unnest(member_flows[1:51]) AS flow, unnest(range(51)) AS pos
          FROM rf
          WHERE len(member_flows) >= 51 AND len(list_filter(member_flows[1:51], lambda x: x IS NULL OR isnan(x))) = 0)
    GROUP BY ALL
),
runs AS (SELECT DISTINCT run_date FROM reach_forecasts)
