latest AS (
    SELECT dbkey, reading_time, CAST(reading_time AS DATE) AS date, received_at, value, qualifier,
           site_code, parameter_code, unit_code
    FROM gauge_readings
    QUALIFY row_number() OVER (
        PARTITION BY dbkey, reading_time
        ORDER BY received_at DESC, value DESC NULLS LAST,
                 site_code, parameter_code, unit_code, qualifier) = 1
),
r AS (
    SELECT l.*, coalesce(l.site_code, c.station) AS station,
           CASE WHEN l.value IS NOT NULL AND NOT isnan(l.value)
                     AND coalesce(l.qualifier NOT IN ('M', 'N'), true)
                     AND abs(l.value + 99999) >= 1 THEN l.value END AS masked
    FROM latest l LEFT JOIN series_catalog c USING (dbkey)
    WHERE coalesce(l.site_code, c.station) IS NOT NULL
),
sd AS (
    SELECT station, parameter_code AS parameter, date, avg(masked) AS value,
           count(masked) AS n_counted, count(*) AS n_rows
    FROM r GROUP BY ALL
),
d AS (SELECT station, parameter, date, value FROM sd WHERE n_counted > 0)
