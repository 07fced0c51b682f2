"""Fixed lookup values of the domain.

Values here must stay exactly as listed: they define pollutant codes, thresholds, weather variable
names and region boxes that downstream tables and dashboards rely on.
"""

from __future__ import annotations

# Pollutants: (API parameter id, code, display name, safe threshold in ug/m3, health category).
POLLUTANTS = [
    (2, "pm25", "PM2.5", 15.0, "Fine Particulates"),
    (1, "pm10", "PM10", 45.0, "Coarse Particulates"),
    (5, "o3", "Ozone", 100.0, "Ground-Level Ozone"),
    (8, "no2", "Nitrogen Dioxide", 40.0, "Nitrogen Oxides"),
    (3, "so2", "Sulfur Dioxide", 20.0, "Sulfur Oxides"),
    (6, "co", "Carbon Monoxide", 4000.0, "Carbon Monoxide"),
]
POLLUTANT_UNIT = "ug/m3"

# Surface weather messages kept from a decoded forecast: (short name, level type, level, variable).
SURFACE_VARIABLES = [
    ("2t", "heightAboveGround", 2, "temp_2m"),
    ("2d", "heightAboveGround", 2, "dewpoint_2m"),
    ("10u", "heightAboveGround", 10, "wind_u_10m"),
    ("10v", "heightAboveGround", 10, "wind_v_10m"),
    ("msl", "meanSea", 0, "pressure_msl"),
    ("tp", "surface", 0, "precip_total"),
    ("sst", "surface", 0, "sst"),
    ("sp", "surface", 0, "pressure_surface"),
]
WEATHER_VARIABLES = [v for _, _, _, v in SURFACE_VARIABLES]
PRIMARY_VARIABLE = "temp_2m"
PLACEHOLDER_VARIABLE = "grib_chunk"

# Region boxes: (region, lat_min, lat_max, lon_min, lon_max); all bounds exclusive, first match wins.
REGIONS = [
    ("north_america", 25.0, 72.0, -130.0, -60.0),
    ("europe", 35.0, 72.0, -10.0, 40.0),
    ("asia", -10.0, 55.0, 60.0, 150.0),
    ("africa", -40.0, 15.0, -20.0, 55.0),
    ("south_america", -55.0, 10.0, -80.0, -35.0),
    ("oceania", -50.0, -10.0, 110.0, 180.0),
]
REGION_UNKNOWN = "unknown"
REGION_OTHER = "other"

# PM2.5 colour bands for maps: green < 12 <= yellow < 35 <= orange <= 55 < red.
PM25_BANDS = [("green", 12.0), ("yellow", 35.0), ("orange", 55.0)]
PM25_BAND_ABOVE = "red"

# Neighbour search and interpolation defaults.
SEARCH_RADIUS_DEG = 2.0
NEIGHBOURS_K = 4
EARTH_RADIUS_KM = 6371.0
IDW_POWER = 2

# Hazard alerts on the live stream.
HAZARD_PARAMETERS = ("pm25", "pm10")
HAZARD_THRESHOLD = 150.0
ALERT_SUBJECT_PREFIX = "Hazardous AQI Alert: "

# Data-quality range check.
PM25_RANGE = (0.0, 1000.0)

# Unit conversion applied during refinement: pm25 reported in ppm is scaled to ug/m3.
PPM_PARAMETER = "pm25"
PPM_UNIT = "ppm"
PPM_FACTOR = 1000.0

# Forecast cycles run every six hours.
CYCLE_HOURS = ("00", "06", "12", "18")
CYCLE_STEP_HOURS = 6
# Forecast file keys in the public model bucket listing (step-0 file of a 0.25 degree cycle).
STEP0_KEY_PATTERN = r"^gfs\.(\d{8})/(\d{2})/atmos/gfs\.t(\d{2})z\.pgrb2\.0p25\.f000$"
CYCLE_LOOKBACK_DAYS = 3

# Calendar used when no reading has a timestamp.
CALENDAR_FALLBACK_START = "2020-01-01"

# Where the wind comes from, clockwise from north in steps of 45 degrees.
WIND_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
