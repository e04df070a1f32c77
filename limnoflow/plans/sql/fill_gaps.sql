WITH ${dense_flow},
pos AS (SELECT station, date, flow_cmd, row_number() OVER (PARTITION BY station ORDER BY date) AS rn FROM dense),
nb AS (
    SELECT *,
           last_value(CASE WHEN flow_cmd IS NOT NULL THEN rn END IGNORE NULLS) OVER back AS prn,
           last_value(flow_cmd IGNORE NULLS) OVER back AS pv,
           first_value(CASE WHEN flow_cmd IS NOT NULL THEN rn END IGNORE NULLS) OVER fwd AS nrn,
           first_value(flow_cmd IGNORE NULLS) OVER fwd AS nv
    FROM pos
    WINDOW back AS (PARTITION BY station ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           fwd AS (PARTITION BY station ORDER BY rn ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station, date,
       CASE WHEN flow_cmd IS NOT NULL THEN flow_cmd
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (rn - prn) / (nrn - prn)
            ELSE coalesce(pv, nv) END AS flow_cmd,
       flow_cmd IS NULL AND coalesce(pv, nv) IS NOT NULL AS filled
FROM nb
