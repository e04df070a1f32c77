WITH ${extended}
SELECT station, test_number, run_date, date FROM hv WHERE own IS NULL
