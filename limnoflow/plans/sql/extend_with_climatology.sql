WITH ${extended}
SELECT station, test_number, run_date, date, value, source FROM extended
