SELECT CAST(try_strptime(week_text, '%Y%m%d') AS DATE) AS week_date, pi_value
FROM drought_index
WHERE regexp_full_match(week_text, '\d{8}') AND try_strptime(week_text, '%Y%m%d') IS NOT NULL
