WITH canals AS (SELECT * FROM $(canal_runoff_monthly))
SELECT lake, month_end, basin_cfs * 1.9835 AS tributary_acft, w.runoff_cfs * 86400 AS west_cf, e.runoff_cfs * 86400 AS east_cf
FROM $(basin_runoff_monthly)
LEFT JOIN (SELECT * FROM canals WHERE canal = 'west') w USING (lake, month_end)
LEFT JOIN (SELECT * FROM canals WHERE canal = 'east') e USING (lake, month_end)
