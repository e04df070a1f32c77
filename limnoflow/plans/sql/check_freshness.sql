WITH last AS (
    SELECT dbkey, max(CAST(reading_time AS DATE)) AS last_stored FROM gauge_readings GROUP BY dbkey
)
SELECT c.dbkey, l.last_stored, c.end_date AS provider_end,
       CASE WHEN l.last_stored IS NULL THEN false
            WHEN c.end_date IS NOT NULL THEN l.last_stored >= c.end_date
            ELSE l.last_stored = DATE '2025-06-29' END AS fresh,
       coalesce(l.last_stored + 1, c.start_date) AS next_date
FROM series_catalog c LEFT JOIN last l USING (dbkey)
WHERE c.category IN ('SW', 'WEATHER')
