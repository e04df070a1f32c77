WITH storage AS (SELECT * FROM $(lake_storage)),
volume AS (SELECT * FROM $(rain_et_volume)),
months AS (
    SELECT b.lake, b.date AS month_end, b.storage_m3 - a.storage_m3 AS storage_change_m3
    FROM storage b JOIN storage a ON a.lake = b.lake AND a.date = CAST(date_trunc('month', b.date) AS DATE) - 1
    WHERE b.date = last_day(b.date)
),
flows AS (
    SELECT lake, last_day(date) AS month_end, sum(inflow_cmd) AS inflow_m3, sum(outflow_cmd) AS outflow_m3
    FROM $(water_balance) GROUP BY ALL
),
depths AS (
    SELECT lake, last_day(date) AS month_end,
           sum(volume_acft) FILTER (WHERE parameter = 'RAIN') * 1233.48 AS rain_m3,
           sum(volume_acft) FILTER (WHERE parameter = 'ETPI') * 1233.48 AS et_m3
    FROM volume GROUP BY ALL
)
SELECT lake, month_end, storage_change_m3, inflow_m3, outflow_m3, rain_m3, et_m3,
       storage_change_m3 - (inflow_m3 - outflow_m3 + rain_m3 - et_m3) AS residual_m3
FROM months LEFT JOIN flows USING (lake, month_end) LEFT JOIN depths USING (lake, month_end)
