stage AS (
    SELECT s.lake, d.date, avg(d.value) AS stage_ft
    FROM d JOIN station_sites s ON s.station = d.station AND s.kind = 'stage'
    WHERE d.parameter = 'STG' GROUP BY ALL
),
pts AS (SELECT DISTINCT lake, curve, stage_ft, value FROM rating_curves),
seg AS (
    SELECT lake, curve, stage_ft AS x0, value AS y0,
           lead(stage_ft) OVER w AS x1, lead(value) OVER w AS y1,
           row_number() OVER w AS k, count(*) OVER (PARTITION BY lake, curve) AS n
    FROM pts WINDOW w AS (PARTITION BY lake, curve ORDER BY stage_ft)
),
segs AS (
    SELECT lake, curve, x0, y0, x1, y1,
           CASE WHEN k = 1 THEN -1e300 ELSE x0 END AS lo,
           CASE WHEN k = n - 1 THEN 1e300 ELSE x1 END AS hi
    FROM seg WHERE x1 IS NOT NULL
),
interp_curve AS (
    SELECT st.lake, st.date, g.curve, g.y0 + (g.y1 - g.y0) * (st.stage_ft - g.x0) / (g.x1 - g.x0) AS y
    FROM stage st JOIN segs g ON g.lake = st.lake AND st.stage_ft > g.lo AND st.stage_ft <= g.hi
),
storage AS (
    SELECT st.lake, st.date, st.stage_ft, st.stage_ft * 0.3048 AS stage_m,
           max(i.y) FILTER (WHERE i.curve = 'storage_acft') AS storage_acft,
           max(i.y) FILTER (WHERE i.curve = 'storage_acft') * 1233.48 AS storage_m3,
           max(i.y) FILTER (WHERE i.curve = 'area_acres') AS area_acres
    FROM stage st LEFT JOIN interp_curve i USING (lake, date)
    GROUP BY st.lake, st.date, st.stage_ft
)
