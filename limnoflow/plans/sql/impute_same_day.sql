WITH ${dense_flow},
obs AS (
    SELECT dense.station, dense.date, dense.flow_cmd / 86400.0 AS flow_cms
    FROM dense JOIN (SELECT DISTINCT station FROM structures WHERE reach_id IS NOT NULL) g USING (station)
),
w AS (
    SELECT *, avg(flow_cms) OVER (
        PARTITION BY station, month(date), day(date) ORDER BY date
        ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING) AS around
    FROM obs
)
SELECT station, date, coalesce(flow_cms, around) AS flow_cms,
       flow_cms IS NULL AND around IS NOT NULL AS imputed
FROM w
