SELECT dbkey, station, recorder FROM series_catalog
WHERE station IN (SELECT station FROM structures)
  AND category = 'SW' AND parameter = 'FLOW' AND statistic = 'MEAN'
  AND recorder IN ('PREF', 'DRV') AND frequency = 'DA'
