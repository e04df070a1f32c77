WITH last AS (
    SELECT dbkey, max(CAST(reading_time AS DATE)) AS last_date FROM gauge_readings GROUP BY dbkey
)
SELECT c.dbkey, c.station, l.last_date,
       CASE WHEN l.last_date IS NULL THEN 'missing'
            WHEN l.last_date < DATE '2025-06-27' THEN 'stale' ELSE 'current' END AS status
FROM series_catalog c LEFT JOIN last l USING (dbkey)
WHERE c.category IN ('SW', 'WEATHER') AND c.end_date IS NULL
UNION ALL
SELECT l.dbkey, NULL AS station, l.last_date, 'uncatalogued' AS status
FROM last l WHERE l.dbkey NOT IN (SELECT dbkey FROM series_catalog)
