WITH ${station_daily},
${lake_storage}
SELECT lake, date, stage_ft, stage_m, storage_acft, storage_m3, area_acres FROM storage
