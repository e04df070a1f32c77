coords AS (
    SELECT * FROM (
        SELECT station,
               TRY_CAST(json_extract_string(metadata_json, '$.features[0].attributes.LAT') AS DOUBLE) AS lat,
               TRY_CAST(json_extract_string(metadata_json, '$.features[0].attributes.LONG') AS DOUBLE) AS lon
        FROM station_sites)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
),
cells AS (SELECT DISTINCT run_date, lat, lon FROM weather_grid),
cell_pairs AS (
    SELECT c.station, g.run_date, g.lat, g.lon,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin((radians(g.lat) - radians(c.lat)) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(g.lat)) * pow(sin((radians(g.lon) - radians(c.lon)) / 2), 2)
           ))) AS distance_km
    FROM coords c CROSS JOIN cells g
),
nearest AS (
    SELECT station, run_date, lat, lon, distance_km FROM cell_pairs
    QUALIFY row_number() OVER (PARTITION BY station, run_date ORDER BY distance_km, lat, lon) = 1
),
wx AS (SELECT DISTINCT station FROM station_sites WHERE kind = 'weather')
