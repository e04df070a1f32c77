WITH rf AS (
    SELECT DISTINCT ON (run_date, reach_id, valid_time) * FROM reach_forecasts
),
m AS (
    SELECT run_date, reach_id, CAST(valid_time AS DATE) AS date, pos + 1 AS member, greatest(flow, 0) AS flow
    FROM (SELECT run_date, reach_id, valid_time,
                 unnest(member_flows[1:51]) AS flow, unnest(range(51)) AS pos
          FROM rf
          WHERE len(member_flows) >= 51 AND len(list_filter(member_flows[1:51], lambda x: x IS NULL OR isnan(x))) = 0)
),
daily AS (SELECT run_date, reach_id, member, date, avg(flow) * 86400 AS v FROM m GROUP BY ALL)
SELECT run_date, reach_id, date, avg(v) AS mean, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS p75, stddev_samp(v) AS std, min(v) AS min, max(v) AS max, count(v) AS n
FROM daily GROUP BY run_date, reach_id, date
