${station_daily},
dense AS (
    SELECT s.lake, s.station, CAST(g AS DATE) AS date, d.value * (0.0283168466 * 86400) AS flow_cmd
    FROM structures s CROSS JOIN generate_series(DATE '2009-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(g)
    LEFT JOIN d ON d.station = s.station AND d.parameter = 'FLOW' AND d.date = CAST(g AS DATE)
)
