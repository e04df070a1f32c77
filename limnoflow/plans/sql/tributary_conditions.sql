WITH ${water_balance},
${areal_rain_et},
wide AS (
    SELECT lake, date,
           max(CASE WHEN parameter = 'RAIN' THEN value_in END) AS rain,
           max(CASE WHEN parameter = 'ETPI' THEN value_in END) AS et
    FROM areal GROUP BY lake, date
),
wk AS (SELECT *, date + CAST((5 - dayofweek(date) + 7) % 7 AS INTEGER) AS week_end FROM wide
       WHERE rain IS NOT NULL AND et IS NOT NULL),
rain AS (SELECT lake, week_end, sum(rain - et) AS net_rain_in FROM wk GROUP BY ALL),
inflow AS (
    SELECT lake, date + CAST((5 - dayofweek(date) + 7) % 7 AS INTEGER) AS week_end,
           avg(netflow_cmd / (0.0283168466 * 86400)) AS net_inflow_cfs
    FROM wb GROUP BY ALL
),
main AS (
    SELECT s.lake, d.date + CAST((5 - dayofweek(d.date) + 7) % 7 AS INTEGER) AS week_end, avg(d.value) AS main_cfs
    FROM structures s JOIN d ON d.station = s.station AND d.parameter = 'FLOW'
    WHERE s.structure LIKE 'G65-%'
    GROUP BY ALL
),
pi AS (
    SELECT CAST(try_strptime(week_text, '%Y%m%d') AS DATE) AS week_date, pi_value
    FROM drought_index
    WHERE regexp_full_match(week_text, '\d{8}') AND try_strptime(week_text, '%Y%m%d') IS NOT NULL
),
piw AS (
    SELECT week_date + CAST((5 - dayofweek(week_date) + 7) % 7 AS INTEGER) AS week_end, avg(pi_value) AS pi
    FROM pi WHERE pi_value IS NOT NULL GROUP BY ALL
),
span AS (SELECT lake, min(week_end) AS lo, max(week_end) AS hi FROM rain GROUP BY lake),
weeks AS (SELECT lake, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM span)
SELECT weeks.lake, weeks.week_end, rain.net_rain_in, inflow.net_inflow_cfs, main.main_cfs, piw.pi
FROM weeks
LEFT JOIN rain USING (lake, week_end)
LEFT JOIN inflow USING (lake, week_end)
LEFT JOIN main USING (lake, week_end)
LEFT JOIN piw USING (week_end)
