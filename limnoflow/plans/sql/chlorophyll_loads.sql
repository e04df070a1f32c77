WITH ${span_flow},
${lab_interpolated},
bal AS (
    SELECT lake, date,
        sum(CASE role WHEN 'direct' THEN q WHEN 'culvert' THEN greatest(q, 0)
                      WHEN 'reversible' THEN greatest(-q, 0) ELSE 0 END) * (0.0283168466 * 86400) AS inflow_cmd
    FROM q GROUP BY lake, date
),
main AS (SELECT DISTINCT lake, sampler FROM structures WHERE starts_with(structure, 'G65-') AND sampler IS NOT NULL),
c AS (
    SELECT m.lake, i.date,
           coalesce(max(i.value) FILTER (WHERE i.test_number = 61), max(i.value) FILTER (WHERE i.test_number = 179)) AS chla
    FROM interp i JOIN main m ON m.sampler = i.station
    WHERE i.test_number IN (61, 179)
    GROUP BY ALL
)
SELECT b.lake, b.date, b.inflow_cmd, c.chla, b.inflow_cmd * c.chla AS load
FROM bal b JOIN c ON c.lake = b.lake AND c.date = b.date
WHERE c.chla IS NOT NULL AND b.inflow_cmd IS NOT NULL
