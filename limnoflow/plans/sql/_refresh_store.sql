rl AS (
    SELECT g.*, CAST(reading_time AS DATE) AS date
    FROM gauge_readings g WHERE parameter_code IN (SELECT p FROM params)
    QUALIFY row_number() OVER (
        PARTITION BY dbkey, reading_time
        ORDER BY received_at DESC, value DESC NULLS LAST,
                 site_code, parameter_code, unit_code, qualifier) = 1
),
${refresh_applied}
