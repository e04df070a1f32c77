"""limnoflow: Spark-native preparation of lake and river time series.

The package turns raw provider extracts (gauge readings, laboratory results,
river ensemble forecasts and a decoded weather grid) into the daily and weekly
tables a lake water-budget and water-quality model consumes: water balances,
nutrient loads, lake chemistry, wind-driven bed stress and bias-corrected
ensemble and climatology forecasts.

Every transform is a ``DataFrame -> DataFrame`` function keyed by lake,
station, reach, member and forecast run, so one plan serves any number of
them.  Layout:

* ``sources``   -- reading the landed tables and legacy CSV workspaces
* ``functions`` -- column expressions: unit factors, date parsing, physics
* ``operators`` -- reusable keyed transforms (cleaning, interpolation,
  resampling, gap filling, curve lookup, histogram CDFs, ensembles, grids)
* ``plans``     -- the products, each a function of the tables it reads
* ``streaming`` -- the incremental refresh as a Structured Streaming job
"""

__version__ = "0.1.0"
