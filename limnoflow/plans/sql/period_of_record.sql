SELECT station, test_number, min(start_date) AS start_date,
       CASE WHEN count(*) = count(end_date) THEN max(end_date) END AS end_date,
       count(*) AS n_entries
FROM series_catalog WHERE category = 'WQ' GROUP BY ALL
