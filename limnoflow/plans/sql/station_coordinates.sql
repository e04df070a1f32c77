SELECT * FROM (
    SELECT station,
           TRY_CAST(json_extract_string(metadata_json, '$.features[0].attributes.LAT') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(metadata_json, '$.features[0].attributes.LONG') AS DOUBLE) AS lon
    FROM station_sites)
WHERE lat IS NOT NULL AND lon IS NOT NULL
