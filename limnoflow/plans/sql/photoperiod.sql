WITH loc AS (
    SELECT * FROM (
        SELECT station,
               TRY_CAST(json_extract_string(metadata_json, '$.features[0].attributes.LAT') AS DOUBLE) AS lat,
               TRY_CAST(json_extract_string(metadata_json, '$.features[0].attributes.LONG') AS DOUBLE) AS lon
        FROM station_sites)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
),
days AS (SELECT CAST(doy AS INTEGER) AS doy FROM range(1, 365) t(doy)),
sun AS (
    SELECT l.station, d.doy, l.lat,
           radians(0.9856 * d.doy - 3.251) AS m
    FROM loc l, days d
),
dec AS (
    SELECT station, doy, lat,
           asin(sin(radians(23.44)) * sin(m + radians(1.916) * sin(m) + radians(0.020) * sin(2 * m) + radians(282.565))) AS dec
    FROM sun
)
SELECT station, doy,
       (2.0 / 15) * degrees(acos(least(1, greatest(-1,
           cos(radians(90 - 4.76 - 1.03 * ln(2.206e-3))) / (cos(radians(lat)) * cos(dec))
           - tan(radians(lat)) * tan(dec))))) AS hours
FROM dec
