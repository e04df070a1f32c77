rr AS (
    SELECT rl.*, coalesce(rl.site_code, c.station) AS station,
           CASE WHEN rl.value IS NOT NULL AND NOT isnan(rl.value)
                     AND coalesce(rl.qualifier NOT IN ('M', 'N'), true)
                     AND abs(rl.value + 99999) >= 1 THEN rl.value END AS masked,
           CAST(strftime(received_at, '%Y%m%d') AS INTEGER) AS batch
    FROM rl LEFT JOIN series_catalog c USING (dbkey)
    WHERE coalesce(rl.site_code, c.station) IS NOT NULL
),
bd AS (
    SELECT dbkey, batch, date, avg(masked) AS value,
           first(station ORDER BY received_at DESC, reading_time DESC) AS station,
           first(parameter_code ORDER BY received_at DESC, reading_time DESC) AS parameter,
           first(unit_code ORDER BY received_at DESC, reading_time DESC) AS unit
    FROM rr GROUP BY dbkey, batch, date
),
pb AS (SELECT dbkey, batch, max(date) AS bmax FROM bd GROUP BY ALL),
pr AS (
    SELECT dbkey, batch, max(bmax) OVER (PARTITION BY dbkey ORDER BY batch
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM pb
),
store AS (
    SELECT bd.* FROM bd JOIN pr USING (dbkey, batch)
    WHERE pr.prior IS NULL OR bd.date > pr.prior
)
