WITH params AS (SELECT unnest(['STG', 'GAGHT']) AS p),
${refresh_store}
SELECT dbkey, station,
       CASE unit WHEN 'ft NGVD29' THEN 'STG' WHEN 'feet' THEN 'GAGHT' END AS datum,
       date, value AS stage_ft
FROM store
