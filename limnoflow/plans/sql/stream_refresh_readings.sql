WITH rl AS (
    SELECT *, CAST(reading_time AS DATE) AS date
    FROM gauge_readings
    QUALIFY row_number() OVER (
        PARTITION BY dbkey, reading_time, CAST(received_at AS DATE)
        ORDER BY received_at DESC, value DESC NULLS LAST, site_code, parameter_code, unit_code, qualifier) = 1
),
${refresh_applied}
SELECT dbkey, station, parameter, date, value FROM store
