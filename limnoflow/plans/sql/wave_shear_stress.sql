WITH ${lake_wind},
${lake_storage},
j AS (
    SELECT w.lake, w.date, w.mean_mph * 0.44704 AS u, s.stage_m - 0.5 AS d
    FROM wind w JOIN storage s USING (lake, date)
),
hp AS (
    SELECT *, 9.81 * d / (u * u) AS dl, 9.81 * 57500 / (u * u) AS ph FROM j WHERE u > 0 AND d > 0
),
ht AS (
    SELECT *,
        0.283 * tanh(0.53 * pow(dl, 0.75)) * tanh(0.00565 * sqrt(ph) / tanh(0.53 * pow(dl, 0.375))) * u * u / 9.81 AS h,
        7.54 * tanh(0.833 * pow(dl, 0.375)) * tanh(0.0379 * sqrt(ph) / tanh(0.833 * pow(dl, 0.375))) * u / 9.81 AS t
    FROM hp
),
-- wave number depth y = 2 pi d / L solves y tanh(y) = 2 pi d / A, found by bisection
kc AS (SELECT *, 2 * pi() * d / (9.81 * t * t * pi() / 2) AS c FROM ht),
ky AS (
    SELECT *, list_reduce(range(200), lambda acc, i:
                  CASE WHEN ((acc[1] + acc[2]) / 2) * tanh((acc[1] + acc[2]) / 2) < c
                       THEN [(acc[1] + acc[2]) / 2, acc[2]] ELSE [acc[1], (acc[1] + acc[2]) / 2] END,
                  [0.0, c + 1.0]) AS b
    FROM kc
),
sol AS (SELECT lake, date, h, t, (b[1] + b[2]) / 2 AS y, d FROM ky)
SELECT j.lake, j.date, sol.h AS height_m, sol.t AS period_s, 2 * pi() * sol.d / sol.y AS length_m,
       10 * sol.h * 1000 * sqrt(1.0034e-6 * pow(2 * pi() / sol.t, 3)) / (2 * sinh(sol.y)) AS stress
FROM j LEFT JOIN sol USING (lake, date)
