SELECT dbkey,
       max(CAST(reading_time AS DATE)) AS last_date,
       max(CASE WHEN value IS NOT NULL AND NOT isnan(value) AND coalesce(qualifier NOT IN ('M', 'N'), true)
                     AND abs(value + 99999) >= 1 THEN CAST(reading_time AS DATE) END) AS last_valid_date,
       count(*) AS n_rows
FROM gauge_readings GROUP BY dbkey
