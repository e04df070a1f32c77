"""Unit factors and site constants used by the products.

The factors are the rounded values the downstream lake model was built with;
they are not exact inverses of one another, so each conversion keeps its own.
"""

# cubic feet per second -> cubic metres per day: ft3->m3 factor times seconds per day
CFS_TO_CMD = 0.0283168466 * 86400
# cubic metres per day -> cfs as used for the regulatory release groups
CMD_TO_CFS_RELEASE = 35.3147 / 86400
# acre-feet -> cubic metres
ACFT_TO_M3 = 1233.48
ACFT_TO_CF = 43560
# cfs held for one day -> acre-feet
CFS_DAY_TO_ACFT = 1.9835
# acre-feet -> cubic feet
ACFT_TO_FT3 = 43560.0
# feet -> metres; miles per hour -> metres per second; millimetres -> inches
FT_TO_M = 0.3048
MPH_TO_MS = 0.44704
MM_TO_IN = 0.0393701
# Kelvin -> degrees Celsius offset; mg/L -> mg/m3
KELVIN_OFFSET = 273.15
MGL_TO_MGM3 = 1000.0
SECONDS_PER_DAY = 86400

# Constant atmospheric phosphorus deposition on the lake, mg/day
ATMOSPHERIC_P_LOAD_MG = 95890410.96

# Provider's no-data sentinel; a value within 1 of it is missing
NO_DATA_VALUE = -99999.0
# Qualifiers that mark a reading as missing (M: missing, N: not recorded)
MISSING_QUALIFIERS = ("M", "N")

# Laboratory test numbers
TEST_TP = 25  # total phosphorus
TEST_OP = 23  # ortho-phosphate
TEST_NH4 = 20  # ammonia
TEST_NO = 18  # nitrate + nitrite
TEST_CHLA_CORRECTED = 61  # chlorophyll-a, corrected
TEST_CHLA_LC = 179  # chlorophyll-a, LC method
TEST_DO = 8  # dissolved oxygen

# Air -> water temperature calibration (intercept, slope) of the weather
# stations WX0_ to WX3_, in that order
AIR_TO_WATER = (
    (1.862667, 0.936899),
    (1.330211, 0.909713),
    (-0.88564, 1.01585),
    (0.388231, 0.980154),
)
# Forecast calibrations (intercept, slope): wind speed, rain in mm, radiation
WIND_CALIBRATION = (4.1868, 0.4167)
RAIN_CALIBRATION = (0.1853, 0.7247)
RADIATION_CALIBRATION = (-0.0347, 1.0530)
