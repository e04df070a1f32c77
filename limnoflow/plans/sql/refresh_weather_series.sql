WITH params AS (SELECT unnest(['RAIN', 'ETPI', 'WNDS', 'AIRT', 'H2OT', 'RADT', 'RADP']) AS p),
${refresh_store},
units AS (
    SELECT dbkey, unit_code AS unit FROM (SELECT dbkey, unit_code, count(*) AS n FROM rr GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY dbkey ORDER BY n DESC, unit_code) = 1
)
SELECT store.dbkey, store.station, store.parameter, units.unit, store.date, store.value
FROM store LEFT JOIN units USING (dbkey)
