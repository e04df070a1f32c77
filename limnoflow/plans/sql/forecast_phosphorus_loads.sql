WITH ${member_flows}, ${rated_stations}
SELECT lake, run_date, member, date,
       coalesce(sum(load), 0) AS station_total,
       95890410.96 AS atmospheric,
       coalesce(sum(load), 0) + 95890410.96 AS total
FROM rated_loads WHERE nutrient = 'P'
GROUP BY ALL
