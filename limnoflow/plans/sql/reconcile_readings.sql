SELECT n.dbkey, n.station, n.parameter, n.date,
       CASE WHEN o.dbkey IS NULL THEN 'added' ELSE 'changed' END AS change, o.value AS old_value, n.value AS new_value
FROM $(clean_readings) n LEFT JOIN $(stream_refresh_readings) o USING (dbkey, date)
WHERE o.dbkey IS NULL OR (o.value IS NULL) != (n.value IS NULL)
   OR abs(o.value - n.value) > 1e-9 * greatest(abs(o.value), abs(n.value))
