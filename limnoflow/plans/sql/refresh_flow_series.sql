WITH params AS (SELECT 'FLOW' AS p),
${refresh_store}
SELECT dbkey, station, date, value * (0.0283168466 * 86400) AS flow_cmd FROM store
