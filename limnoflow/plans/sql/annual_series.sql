WITH ${station_daily},
b AS (SELECT station, parameter, make_date(year(date), 12, 31) AS year_end, sum(value) AS s, avg(value) AS mean,
             count(value) AS n
      FROM d GROUP BY ALL),
span AS (SELECT station, parameter, year(min(year_end)) AS lo, year(max(year_end)) AS hi FROM b GROUP BY ALL),
sk AS (SELECT station, parameter, make_date(CAST(unnest(range(lo, hi + 1)) AS INTEGER), 12, 31) AS year_end FROM span)
SELECT sk.station, sk.parameter, sk.year_end, coalesce(b.s, 0) AS sum, b.mean, coalesce(b.n, 0) AS n_days
FROM sk LEFT JOIN b USING (station, parameter, year_end)
