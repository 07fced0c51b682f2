"""Reference SQL for DuckDB stating what queries return, written independently of the Spark
plans: the neighbour search is a brute-force cross join and time matching scans every forecast
instance of a reading's site. Each constant is a complete query over the source tables registered
as views under their names (raw_readings, raw_forecast, archive_csv, ...). Shared steps are
fragments of ``WITH`` clauses so every query states the same refinement rules."""

from __future__ import annotations

# ---------------------------------------------------------------------------- shared fragments
REGION_CASE = """CASE WHEN {lat} IS NULL OR {lon} IS NULL THEN 'unknown'
  WHEN {lat} > 25 AND {lat} < 72 AND {lon} > -130 AND {lon} < -60 THEN 'north_america'
  WHEN {lat} > 35 AND {lat} < 72 AND {lon} > -10 AND {lon} < 40 THEN 'europe'
  WHEN {lat} > -10 AND {lat} < 55 AND {lon} > 60 AND {lon} < 150 THEN 'asia'
  WHEN {lat} > -40 AND {lat} < 15 AND {lon} > -20 AND {lon} < 55 THEN 'africa'
  WHEN {lat} > -55 AND {lat} < 10 AND {lon} > -80 AND {lon} < -35 THEN 'south_america'
  WHEN {lat} > -50 AND {lat} < -10 AND {lon} > 110 AND {lon} < 180 THEN 'oceania'
  ELSE 'other' END"""

UTC_DAY = "strftime(timezone('UTC', {ts}), '%Y-%m-%d')"

REFINED_READINGS = """
rr_typed AS (
  SELECT location, parameter,
         CASE WHEN parameter = 'pm25' AND unit = 'ppm' THEN value * 1000.0 ELSE value END AS value,
         CASE WHEN parameter = 'pm25' AND unit = 'ppm' THEN 'ug/m3' ELSE unit END AS unit,
         try_cast("timestamp" AS TIMESTAMPTZ) AS ts,
         latitude, longitude, country, city, source_name, arrival_time
  FROM raw_readings),
refined_readings AS (
  SELECT concat_ws('_', location, country) AS station_id, location, parameter, value, unit,
         ts AS "timestamp", latitude, longitude, country, city, source_name
  FROM (SELECT *, row_number() OVER (
               PARTITION BY location, parameter, ts
               ORDER BY arrival_time, value, unit NULLS FIRST, latitude, longitude, country NULLS FIRST,
                        city NULLS FIRST, source_name NULLS FIRST) AS rn
        FROM rr_typed
        WHERE value IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) t
  WHERE rn = 1)"""

REFINED_READINGS_COMPAT = """
rc_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (
           PARTITION BY location, parameter, "timestamp"
           ORDER BY arrival_time, value NULLS LAST, unit NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                    country NULLS FIRST, city NULLS FIRST, source_name NULLS FIRST) AS rn
         FROM raw_readings) t WHERE rn = 1),
refined_readings AS (
  SELECT concat_ws('_', location, country) AS station_id, location, parameter,
         CASE WHEN parameter = 'pm25' AND unit = 'ppm' THEN value * 1000.0 ELSE value END AS value,
         CASE WHEN parameter = 'pm25' AND unit = 'ppm' THEN 'ug/m3' ELSE unit END AS unit,
         try_cast("timestamp" AS TIMESTAMPTZ) AS "timestamp", latitude, longitude, country, city, source_name
  FROM rc_first
  WHERE value IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)"""


def _refined_forecast(keys: str, order: str) -> str:
    return f"""
refined_forecast AS (
  SELECT variable, value, forecast_time, round(latitude, 2) AS grid_lat,
         CASE WHEN round(longitude, 2) > 180 THEN round(longitude, 2) - 360 ELSE round(longitude, 2) END AS grid_lon,
         cycle_date, cycle_hour
  FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn
        FROM raw_forecast WHERE variable IS NOT NULL AND variable <> 'grib_chunk') t
  WHERE rn = 1)"""


REFINED_FORECAST = _refined_forecast("latitude, longitude, variable, cycle_date, cycle_hour, forecast_time",
                                     "value NULLS LAST")
REFINED_FORECAST_COMPAT = _refined_forecast("latitude, longitude, variable, cycle_date, cycle_hour",
                                            "value NULLS LAST, forecast_time")


def _pairs(wrap: bool) -> str:
    dlon = ("least(abs(s.longitude - c.grid_lon), 360 - abs(s.longitude - c.grid_lon))" if wrap
            else "(s.longitude - c.grid_lon)")
    return f"""
sites AS (SELECT DISTINCT latitude, longitude FROM refined_readings
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
cells AS (SELECT DISTINCT grid_lat, grid_lon FROM refined_forecast
          WHERE grid_lat IS NOT NULL AND grid_lon IS NOT NULL),
pairs AS (
  SELECT * FROM (
    SELECT s.latitude, s.longitude, c.grid_lat, c.grid_lon,
           sqrt((s.latitude - c.grid_lat) * (s.latitude - c.grid_lat) + {dlon} * {dlon}) AS dist_deg
    FROM sites s CROSS JOIN cells c) t
  WHERE dist_deg <= 2.0),
nearest AS (
  SELECT latitude, longitude, CAST(rank AS INTEGER) AS rank, grid_lat, grid_lon, dist_deg,
         12742.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM (SELECT *, least(greatest(
                 sin(radians(grid_lat - latitude) / 2) * sin(radians(grid_lat - latitude) / 2)
                 + cos(radians(latitude)) * cos(radians(grid_lat))
                   * sin(radians(grid_lon - longitude) / 2) * sin(radians(grid_lon - longitude) / 2), 0), 1) AS a
        FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY dist_deg, grid_lat, grid_lon)
                        AS rank FROM pairs) r
        WHERE rank <= 4) t)"""


PAIRS = _pairs(False)
PAIRS_WRAPPED = _pairs(True)


def _idw(value: str = "f.value", cond: str = "TRUE") -> str:
    has = f"({cond}) AND {value} IS NOT NULL"
    return (f"coalesce(max(CASE WHEN {has} AND n.distance_km = 0 THEN {value} END), "
            f"sum(CASE WHEN {has} AND n.distance_km > 0 THEN {value} * (1.0 / (n.distance_km * n.distance_km)) END) / "
            f"sum(CASE WHEN {has} AND n.distance_km > 0 THEN 1.0 / (n.distance_km * n.distance_km) END))")


VARIABLES = ["temp_2m", "dewpoint_2m", "wind_u_10m", "wind_v_10m", "pressure_msl", "precip_total", "sst",
             "pressure_surface"]

INSTANCES = """
instances AS (
  SELECT n.latitude, n.longitude, f.cycle_date, f.cycle_hour, f.forecast_time,
         try_cast(f.forecast_time AS TIMESTAMPTZ) AS ft,
         strptime(f.cycle_date || ' ' || f.cycle_hour, '%Y-%m-%d %H') AS cycle_start,
         """ + ",\n         ".join(f"{_idw(cond=f'f.variable = {chr(39)}{v}{chr(39)}')} AS forecast_{v}" for v in VARIABLES) + """,
         count(*) FILTER (WHERE f.variable = 'temp_2m') AS temp_rows
  FROM nearest n JOIN refined_forecast f ON f.grid_lat = n.grid_lat AND f.grid_lon = n.grid_lon
  GROUP BY n.latitude, n.longitude, f.cycle_date, f.cycle_hour, f.forecast_time),
matched AS (
  SELECT * FROM (
    SELECT r.location, r.parameter, r."timestamp", i.*,
           row_number() OVER (PARTITION BY r.location, r.parameter, r."timestamp"
                              ORDER BY abs(epoch_us(i.ft) - epoch_us(r."timestamp")), i.ft, i.cycle_start DESC) AS rn
    FROM refined_readings r JOIN instances i ON i.latitude = r.latitude AND i.longitude = r.longitude
    WHERE r."timestamp" IS NOT NULL AND i.temp_rows > 0) t
  WHERE rn = 1)"""


def _fact(keep_unmatched: bool = False, all_variables: bool = False) -> str:
    join = "LEFT JOIN" if keep_unmatched else "JOIN"
    region = REGION_CASE.format(lat="r.latitude", lon="r.longitude")
    day = UTC_DAY.format(ts='r."timestamp"')
    if all_variables:
        cols = ('r.station_id, r.parameter, r.value AS actual_value, r."timestamp" AS reading_timestamp, '
                'm.ft AS forecast_timestamp, ' + ", ".join(f"m.forecast_{v}" for v in VARIABLES))
    else:
        cols = ('r.station_id, r.parameter, r.value AS actual_value, r.unit, r."timestamp" AS reading_timestamp, '
                'm.forecast_temp_2m AS forecast_value, m.ft AS forecast_timestamp, n1.grid_lat AS nearest_grid_lat, '
                'n1.grid_lon AS nearest_grid_lon, n1.distance_km, r.country, r.city')
    return f"""
fact AS (
  SELECT {cols}, {region} AS region, {day} AS event_date
  FROM refined_readings r
  {join} nearest n1 ON n1.latitude = r.latitude AND n1.longitude = r.longitude AND n1.rank = 1
  LEFT JOIN matched m ON m.location = r.location AND m.parameter = r.parameter AND m."timestamp" = r."timestamp")"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


FACT_WITH = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS, INSTANCES, _fact())

DIM_STATION_CTE = """
dim_station AS (
  SELECT station_id, location AS name, country, city, latitude, longitude, parameter AS sensor_type,
         """ + REGION_CASE.format(lat="latitude", lon="longitude") + """ AS region
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id
               ORDER BY "timestamp" IS NULL, "timestamp", parameter, location, country NULLS FIRST, city NULLS FIRST,
                        latitude, longitude, unit NULLS FIRST, value, source_name NULLS FIRST) AS rn
        FROM refined_readings) t
  WHERE rn = 1)"""

DIM_DATE_CTE = """
dim_date AS (
  SELECT strftime(d, '%Y-%m-%d') AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST((month(d) - 1) // 3 + 1 AS INTEGER) AS quarter, dayname(d) AS day_of_week, monthname(d) AS month_name
  FROM (SELECT unnest(generate_series(
                 CAST(min(timezone('UTC', "timestamp")) AS DATE),
                 CAST(max(timezone('UTC', "timestamp")) AS DATE) + 1, INTERVAL 1 DAY)) AS d
        FROM refined_readings) g)"""

DIM_POLLUTANT_CTE = """
dim_pollutant AS (
  SELECT * FROM (VALUES ('pm25', 'PM2.5', 'ug/m3', 15.0, 'Fine Particulates'),
                        ('pm10', 'PM10', 'ug/m3', 45.0, 'Coarse Particulates'),
                        ('o3', 'Ozone', 'ug/m3', 100.0, 'Ground-Level Ozone'),
                        ('no2', 'Nitrogen Dioxide', 'ug/m3', 40.0, 'Nitrogen Oxides'),
                        ('so2', 'Sulfur Dioxide', 'ug/m3', 20.0, 'Sulfur Oxides'),
                        ('co', 'Carbon Monoxide', 'ug/m3', 4000.0, 'Carbon Monoxide'))
         AS t(pollutant_code, name, unit, safe_threshold, health_category))"""

CLEAN_ARCHIVE_CTE = """
typed_archive AS (
  SELECT CASE WHEN regexp_full_match(location_id, '[+-]?[0-9]+') THEN try_cast(location_id AS BIGINT) END AS location_id,
         CASE WHEN regexp_full_match(sensors_id, '[+-]?[0-9]+') THEN try_cast(sensors_id AS BIGINT) END AS sensors_id,
         location,
         try_cast(datetime AS TIMESTAMPTZ) AS datetime_utc,
         CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(lat AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(lon AS DOUBLE) END AS longitude,
         parameter, units,
         nullif(CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN try_cast(value AS DOUBLE) END, -999.0) AS value,
         coalesce(regexp_full_match(parameter, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS shifted
  FROM archive_csv)"""

# ---------------------------------------------------------------------------- queries
REFINE_READINGS = _with(REFINED_READINGS) + "SELECT * FROM refined_readings"
REFINE_READINGS_COMPAT = _with(REFINED_READINGS_COMPAT) + "SELECT * FROM refined_readings"
REFINE_FORECAST = _with(REFINED_FORECAST) + "SELECT * FROM refined_forecast"
REFINE_FORECAST_COMPAT = _with(REFINED_FORECAST_COMPAT) + "SELECT * FROM refined_forecast"

RADIUS_JOIN = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS) + "SELECT * FROM pairs"
RADIUS_JOIN_WRAPPED = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS_WRAPPED) + "SELECT * FROM pairs"
NEAREST_GRID_CELLS = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS) + "SELECT * FROM nearest"

STATION_CYCLE_WEATHER = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS) + f"""
SELECT n.latitude, n.longitude, f.cycle_date, f.cycle_hour, try_cast(f.forecast_time AS TIMESTAMPTZ) AS forecast_time,
       f.variable, {_idw()} AS value, CAST(count(f.value) AS INTEGER) AS cells_used
FROM nearest n JOIN refined_forecast f ON f.grid_lat = n.grid_lat AND f.grid_lon = n.grid_lon
GROUP BY n.latitude, n.longitude, f.cycle_date, f.cycle_hour, f.forecast_time, f.variable"""

BUILD_FACT = FACT_WITH + "SELECT * FROM fact"
BUILD_FACT_WRAPPED = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS_WRAPPED, INSTANCES, _fact()) + "SELECT * FROM fact"
FACT_KEEP_UNMATCHED = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS, INSTANCES,
                            _fact(keep_unmatched=True)) + "SELECT * FROM fact"
FACT_ALL_VARIABLES = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS, INSTANCES,
                           _fact(all_variables=True)) + "SELECT * FROM fact"

MATCH_FORECAST_TIME = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS, INSTANCES) + """
SELECT r.station_id, r.parameter, r."timestamp" AS reading_timestamp, m.ft AS forecast_timestamp,
       m.cycle_date, m.cycle_hour, (epoch_us(m.ft) - epoch_us(r."timestamp")) / 3600000000.0 AS diff_hours
FROM refined_readings r JOIN matched m ON m.location = r.location AND m.parameter = r.parameter
                                      AND m."timestamp" = r."timestamp\""""

STATION_WIND = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS, INSTANCES, _fact(all_variables=True)) + """
SELECT station_id, parameter, reading_timestamp, forecast_wind_u_10m AS wind_u, forecast_wind_v_10m AS wind_v,
       sqrt(forecast_wind_u_10m * forecast_wind_u_10m + forecast_wind_v_10m * forecast_wind_v_10m) AS wind_speed,
       CASE WHEN forecast_wind_u_10m IS NULL OR forecast_wind_v_10m IS NULL THEN NULL
            WHEN forecast_wind_u_10m = 0 AND forecast_wind_v_10m = 0 THEN 0.0
            ELSE (degrees(atan2(-forecast_wind_u_10m, -forecast_wind_v_10m)) + 360) % 360 END AS wind_dir_deg
FROM fact"""

LEVELS_BY_WIND = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS, INSTANCES, _fact(all_variables=True).replace(
    "r.station_id,", "r.station_id, r.unit,", 1)) + """,
wind AS (
  SELECT *, (degrees(atan2(-forecast_wind_u_10m, -forecast_wind_v_10m)) + 360) % 360 AS deg
  FROM fact
  WHERE unit IN ('ug/m3', 'µg/m³') AND actual_value >= 0 AND NOT isnan(actual_value)
    AND (forecast_wind_u_10m <> 0 OR forecast_wind_v_10m <> 0)
    AND NOT isnan(forecast_wind_u_10m) AND NOT isnan(forecast_wind_v_10m)),
safe(parameter, safe_threshold) AS (
  VALUES ('pm25', 15.0), ('pm10', 45.0), ('o3', 100.0), ('no2', 40.0), ('so2', 20.0), ('co', 4000.0))
SELECT station_id, parameter,
       CASE WHEN deg < 22.5 OR deg >= 337.5 THEN 'N' WHEN deg < 67.5 THEN 'NE' WHEN deg < 112.5 THEN 'E'
            WHEN deg < 157.5 THEN 'SE' WHEN deg < 202.5 THEN 'S' WHEN deg < 247.5 THEN 'SW'
            WHEN deg < 292.5 THEN 'W' ELSE 'NW' END AS wind_from,
       count(*) AS readings, avg(actual_value) AS mean_value,
       avg(CAST(actual_value > safe_threshold AS INTEGER)) AS share_above
FROM wind LEFT JOIN safe USING (parameter)
GROUP BY 1, 2, 3"""

PIVOT_WEATHER = _with(REFINED_FORECAST) + """
SELECT grid_lat, grid_lon, forecast_time, cycle_date, cycle_hour,
       """ + ",\n       ".join(f"min(value) FILTER (WHERE variable = '{v}') AS {v}" for v in VARIABLES) + """
FROM refined_forecast
WHERE grid_lat IS NOT NULL AND grid_lon IS NOT NULL AND variable IN (""" + ", ".join(f"'{v}'" for v in VARIABLES) + """)
GROUP BY grid_lat, grid_lon, forecast_time, cycle_date, cycle_hour"""

DIM_STATION = _with(REFINED_READINGS, DIM_STATION_CTE) + "SELECT * FROM dim_station"
DIM_DATE = _with(REFINED_READINGS, DIM_DATE_CTE) + "SELECT * FROM dim_date"

BUILD_DIMENSIONS = _with(REFINED_READINGS, DIM_STATION_CTE, DIM_DATE_CTE, DIM_POLLUTANT_CTE) + """
SELECT 'dim_station' AS table_name, count(*) AS row_count FROM dim_station
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_pollutant', count(*) FROM dim_pollutant"""

STAR_JOIN = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS, INSTANCES, _fact(), DIM_STATION_CTE, DIM_DATE_CTE,
                  DIM_POLLUTANT_CTE) + """
SELECT f.station_id, f.parameter, f.reading_timestamp, f.actual_value, f.forecast_value, f.region, f.event_date,
       s.name AS station_name, s.sensor_type, d.year, d.month, d.day_of_week, p.name AS pollutant_name,
       p.safe_threshold, p.health_category
FROM fact f LEFT JOIN dim_station s ON s.station_id = f.station_id
LEFT JOIN dim_date d ON d.date_key = f.event_date
LEFT JOIN dim_pollutant p ON p.pollutant_code = f.parameter"""


def _quality(readings: str, ts_null: str, forecast: str) -> str:
    return f"""
, rq AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_value,
         count(*) FILTER (WHERE {ts_null}) AS null_timestamp,
         count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coordinates,
         count(*) FILTER (WHERE parameter = 'pm25') AS pm25_rows,
         count(*) FILTER (WHERE parameter = 'pm25' AND (value < 0 OR value > 1000 OR isnan(value))) AS pm25_bad
  FROM {readings}),
fq AS (SELECT count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_value FROM {forecast}),
checks AS (
  SELECT 'readings' AS table_name, 'null_value' AS check_name, null_value AS failed, rows AS total FROM rq
  UNION ALL SELECT 'readings', 'null_timestamp', null_timestamp, rows FROM rq
  UNION ALL SELECT 'readings', 'null_coordinates', null_coordinates, rows FROM rq
  UNION ALL SELECT 'readings', 'pm25_out_of_range', pm25_bad, pm25_rows FROM rq
  UNION ALL SELECT 'forecast', 'null_value', null_value, rows FROM fq)
SELECT table_name, check_name, CAST(failed AS BIGINT) AS failed, CAST(total AS BIGINT) AS total
FROM checks WHERE failed > 0"""


QUALITY_REPORT = _with(REFINED_READINGS, REFINED_FORECAST).rstrip("\n") + _quality(
    "refined_readings", '"timestamp" IS NULL', "refined_forecast")
QUALITY_REPORT_RAW = "WITH raw_r AS (SELECT *, try_cast(\"timestamp\" AS TIMESTAMPTZ) AS ts FROM raw_readings)" + _quality(
    "raw_r", "ts IS NULL", "raw_forecast")
BUILD_LAKEHOUSE = QUALITY_REPORT

DUPLICATE_REPORT = """
SELECT 'raw_readings' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT location, parameter, "timestamp" FROM raw_readings)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT location, parameter, "timestamp" FROM raw_readings)) AS extra_copies,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_readings)) AS exact_copies
FROM raw_readings
UNION ALL
SELECT 'raw_forecast', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude, variable, cycle_date, cycle_hour, forecast_time FROM raw_forecast)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude, variable, cycle_date, cycle_hour, forecast_time FROM raw_forecast)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_forecast))
FROM raw_forecast
UNION ALL
SELECT 'reading_stream', count(*), (SELECT count(DISTINCT sequence_number) FROM reading_stream),
       count(*) - (SELECT count(DISTINCT sequence_number) FROM reading_stream),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reading_stream))
FROM reading_stream
UNION ALL
SELECT 'archive_csv', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM archive_csv)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM archive_csv)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM archive_csv))
FROM archive_csv"""

HAZARD_ALERTS_BATCH = """
SELECT location, parameter, value, "timestamp", arrival_time,
       'Hazardous AQI Alert: ' || location AS subject,
       'Hazardous ' || parameter || ' reading of ' || CAST(value AS VARCHAR) || ' detected in ' || location AS message
FROM raw_readings
WHERE parameter IN ('pm25', 'pm10') AND value IS NOT NULL AND NOT isnan(value) AND value > 150"""

THRESHOLD_EXCEEDANCE = _with(REFINED_READINGS, DIM_POLLUTANT_CTE) + """
SELECT r.station_id, r.parameter, r."timestamp", r.value, p.safe_threshold,
       CASE WHEN p.safe_threshold IS NULL THEN NULL WHEN isnan(r.value) THEN false ELSE r.value > p.safe_threshold END AS exceeds
FROM refined_readings r LEFT JOIN dim_pollutant p ON p.pollutant_code = r.parameter"""

CLEAN_ARCHIVE = _with(CLEAN_ARCHIVE_CTE) + "SELECT * FROM typed_archive"

MONTHLY_TREND = _with(CLEAN_ARCHIVE_CTE) + """
SELECT CAST(date_trunc('month', timezone('UTC', datetime_utc)) AS DATE) AS month, parameter, count(*) AS readings,
       avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS mean_value
FROM typed_archive WHERE NOT shifted AND datetime_utc IS NOT NULL
GROUP BY 1, 2"""

COVERAGE_TABLE = _with(CLEAN_ARCHIVE_CTE) + """
SELECT location_id, parameter, count(*) AS rows, count(DISTINCT CAST(timezone('UTC', datetime_utc) AS DATE)) AS days,
       min(datetime_utc) AS first_time, max(datetime_utc) AS last_time
FROM typed_archive WHERE NOT shifted AND datetime_utc IS NOT NULL AND location_id IS NOT NULL
GROUP BY 1, 2"""

PARAMETER_DISTRIBUTION_ARCHIVE = "SELECT parameter, count(*) AS rows FROM archive_csv GROUP BY parameter"
PARAMETER_DISTRIBUTION_FACT = FACT_WITH + "SELECT parameter, count(*) AS rows FROM fact GROUP BY parameter"

REGION_BREAKDOWN = FACT_WITH + """
SELECT region, parameter, count(*) AS readings, count(DISTINCT station_id) AS stations,
       avg(actual_value) FILTER (WHERE actual_value IS NOT NULL AND NOT isnan(actual_value)) AS mean_value
FROM fact GROUP BY region, parameter"""

LEVEL_TREND_STATION = FACT_WITH + """
SELECT station_id, event_date, parameter, count(*) AS readings,
       avg(actual_value) FILTER (WHERE NOT isnan(actual_value)) AS mean_value
FROM fact WHERE event_date IS NOT NULL GROUP BY station_id, event_date, parameter"""

LEVEL_TREND_REGION = FACT_WITH + """
SELECT region, event_date, parameter, count(*) AS readings, count(DISTINCT station_id) AS stations,
       avg(actual_value) FILTER (WHERE NOT isnan(actual_value)) AS mean_value
FROM fact WHERE event_date IS NOT NULL GROUP BY region, event_date, parameter"""

FORECAST_VS_ACTUAL = FACT_WITH + """
SELECT event_date, region, parameter, count(*) AS readings,
       avg(actual_value) FILTER (WHERE NOT isnan(actual_value)) AS mean_actual,
       avg(forecast_value) AS mean_forecast, count(forecast_value) AS matched
FROM fact WHERE event_date IS NOT NULL GROUP BY event_date, region, parameter"""

RECENT_MEASUREMENTS = FACT_WITH + """
SELECT CAST(row_number() OVER (ORDER BY reading_timestamp DESC, station_id, parameter) AS INTEGER) AS rank,
       station_id, parameter, reading_timestamp, actual_value, region
FROM fact WHERE reading_timestamp IS NOT NULL
ORDER BY reading_timestamp DESC, station_id, parameter LIMIT 100"""

DATASET_SUMMARY = FACT_WITH + """
SELECT count(*) AS rows, count(DISTINCT station_id) AS stations, count(DISTINCT region) AS regions,
       count(DISTINCT parameter) AS parameters, min(event_date) AS first_date, max(event_date) AS last_date
FROM fact"""

EXCEEDANCE_RATE_REGION = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS, INSTANCES, _fact(), DIM_POLLUTANT_CTE) + """
SELECT f.region, f.parameter,
       count(*) FILTER (WHERE f.actual_value IS NOT NULL AND NOT isnan(f.actual_value)) AS readings,
       count(*) FILTER (WHERE f.actual_value IS NOT NULL AND NOT isnan(f.actual_value)
                        AND f.actual_value > p.safe_threshold) AS exceeding,
       CAST(count(*) FILTER (WHERE f.actual_value IS NOT NULL AND NOT isnan(f.actual_value)
                             AND f.actual_value > p.safe_threshold) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE f.actual_value IS NOT NULL AND NOT isnan(f.actual_value)), 0) AS share
FROM fact f JOIN dim_pollutant p ON p.pollutant_code = f.parameter
GROUP BY f.region, f.parameter"""

PM25_BAND = """CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL WHEN {v} < 12 THEN 'green' WHEN {v} < 35 THEN 'yellow'
  WHEN {v} <= 55 THEN 'orange' ELSE 'red' END"""

STATION_MAP = _with(REFINED_READINGS, DIM_STATION_CTE) + """
, agg AS (SELECT station_id, count(*) AS readings,
                CAST(avg(TRY_CAST(CASE WHEN parameter = 'pm25' AND NOT isnan(value) THEN value END AS DECIMAL(38, 18)))
                     AS DOUBLE) AS mean_pm25
         FROM refined_readings GROUP BY station_id)
SELECT a.station_id, s.latitude, s.longitude, a.readings, a.mean_pm25, """ + PM25_BAND.format(v="a.mean_pm25") + """ AS band
FROM agg a JOIN dim_station s ON s.station_id = a.station_id"""

CURRENT_STATION_LEVELS = _with(REFINED_READINGS) + """
SELECT station_id, parameter, "timestamp", value, latitude, longitude,
       CASE WHEN parameter = 'pm25' THEN """ + PM25_BAND.format(v="value") + """ END AS band
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, parameter
             ORDER BY "timestamp" DESC, location DESC, value DESC, latitude DESC, longitude DESC) AS rn
      FROM refined_readings WHERE "timestamp" IS NOT NULL) t
WHERE rn = 1"""

STALE_STATIONS = _with(REFINED_READINGS) + """
SELECT station_id, max("timestamp") AS latest,
       (epoch_us(TIMESTAMPTZ '2026-06-29 00:00:00+00') - epoch_us(max("timestamp"))) / 3600000000.0 AS age_hours,
       count(*) AS readings
FROM refined_readings GROUP BY station_id
HAVING max("timestamp") IS NULL OR max("timestamp") < TIMESTAMPTZ '2026-06-27 00:00:00+00'"""

ARCHIVE_VS_LIVE_OVERLAP = _with(REFINED_READINGS, CLEAN_ARCHIVE_CTE) + """
, a AS (SELECT location_id, count(*) AS archive_rows, max(datetime_utc) AS archive_last
        FROM typed_archive WHERE NOT shifted AND location_id IS NOT NULL GROUP BY location_id),
l AS (SELECT CAST(substr(location, 5) AS BIGINT) AS location_id, count(*) AS live_rows, min("timestamp") AS live_first
      FROM refined_readings WHERE regexp_full_match(location, 'loc_(0|[1-9][0-9]*)') GROUP BY location)
SELECT a.location_id, a.archive_rows, l.live_rows, a.archive_last, l.live_first FROM a JOIN l USING (location_id)"""

READING_ARRIVAL_LAG = """
WITH t AS (SELECT arrival_time, epoch_us(arrival_time) - epoch_us(try_cast("timestamp" AS TIMESTAMPTZ)) AS lag
           FROM raw_readings)
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE lag <= 3600000000) AS within_1h,
       count(*) FILTER (WHERE lag > 3600000000 AND lag <= 86400000000) AS within_24h,
       count(*) FILTER (WHERE lag > 86400000000) AS later,
       count(*) FILTER (WHERE lag IS NULL) AS untimed
FROM t GROUP BY 1"""

FORECAST_CYCLE_COMPLETENESS = """
WITH f AS (SELECT *, strptime(cycle_date || ' ' || cycle_hour, '%Y-%m-%d %H') AS cycle_start FROM raw_forecast),
expected AS (SELECT unnest(generate_series(min(cycle_start), max(cycle_start), INTERVAL 6 HOUR)) AS cycle_start FROM f),
per AS (SELECT cycle_start, count(DISTINCT variable) AS variables,
               count(DISTINCT (latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS cells,
               count(*) AS rows
        FROM f WHERE variable IN (""" + ", ".join(f"'{v}'" for v in VARIABLES) + """) GROUP BY cycle_start)
SELECT e.cycle_start, coalesce(p.variables, 0) AS variables, coalesce(p.cells, 0) AS cells, coalesce(p.rows, 0) AS rows,
       coalesce(p.variables, 0) = 8 AS complete
FROM expected e LEFT JOIN per p USING (cycle_start)"""

METRIC_ALARMS = """
WITH j AS (
  SELECT r.alarm_name, r.statistic, r.period_s, r.threshold,
         epoch(p.ts)::BIGINT - (epoch(p.ts)::BIGINT % r.period_s) AS ws, p.value
  FROM metric_points p JOIN alarm_rules r USING (namespace, metric_name, dimension_name, dimension_value)
  WHERE p.value IS NOT NULL),
g AS (SELECT alarm_name, ws, any_value(statistic) AS statistic, any_value(period_s) AS period_s,
             any_value(threshold) AS threshold, sum(value) AS s, max(value) AS m FROM j GROUP BY alarm_name, ws)
SELECT alarm_name, to_timestamp(ws) AS window_start, to_timestamp(ws + period_s) AS window_end,
       CASE WHEN statistic = 'Maximum' THEN m ELSE s END AS statistic_value
FROM g WHERE (CASE WHEN statistic = 'Maximum' THEN m ELSE s END) > threshold"""

FLATTEN_API_RESULTS = """
WITH ok AS (
  SELECT response_id, parameter_id,
         try_cast(json_extract(body, '$.results') AS JSON[]) AS results
  FROM api_responses WHERE status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'),
items AS (SELECT response_id, parameter_id, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS position FROM ok)
SELECT response_id, CAST(position AS INTEGER) AS position,
       CASE WHEN json_extract(r, '$.locationsId') IS NULL OR json_type(r, '$.locationsId') = 'NULL' THEN 'loc_unknown'
            ELSE 'loc_' || CAST(CAST(json_extract(r, '$.locationsId') AS BIGINT) AS VARCHAR) END AS location,
       CASE parameter_id WHEN 2 THEN 'pm25' WHEN 1 THEN 'pm10' WHEN 5 THEN 'o3' WHEN 8 THEN 'no2'
                         WHEN 3 THEN 'so2' WHEN 6 THEN 'co' END AS parameter,
       try_cast(json_extract(r, '$.value') AS DOUBLE) AS value, 'ug/m3' AS unit,
       coalesce(json_extract_string(r, '$.datetime.utc'), '') AS "timestamp",
       try_cast(json_extract(r, '$.coordinates.latitude') AS DOUBLE) AS latitude,
       try_cast(json_extract(r, '$.coordinates.longitude') AS DOUBLE) AS longitude,
       '' AS country, '' AS city, 'openaq' AS source_name
FROM items"""

EXPAND_GRID_MESSAGES = """
WITH v(short_name, type_of_level, level, variable) AS (VALUES
  ('2t', 'heightAboveGround', 2, 'temp_2m'), ('2d', 'heightAboveGround', 2, 'dewpoint_2m'),
  ('10u', 'heightAboveGround', 10, 'wind_u_10m'), ('10v', 'heightAboveGround', 10, 'wind_v_10m'),
  ('msl', 'meanSea', 0, 'pressure_msl'), ('tp', 'surface', 0, 'precip_total'),
  ('sst', 'surface', 0, 'sst'), ('sp', 'surface', 0, 'pressure_surface')),
pts AS (SELECT v.variable, m.cycle_date, m.cycle_hour, m.step,
               unnest(m.latitudes) AS la, unnest(m.longitudes) AS lo, unnest(m."values") AS va
        FROM grid_messages m JOIN v USING (short_name, type_of_level, level))
SELECT variable, round_even(va, 4) AS value, round_even(la, 4) AS latitude, round_even(lo, 4) AS longitude,
       strftime(strptime(cycle_date || cycle_hour, '%Y%m%d%H') + to_hours(step), '%Y-%m-%dT%H:%M:%SZ') AS forecast_time,
       strftime(strptime(cycle_date, '%Y%m%d'), '%Y-%m-%d') AS cycle_date, cycle_hour
FROM pts"""

LATEST_AVAILABLE_CYCLE = """
WITH named AS (SELECT CAST(strptime(regexp_extract(key, '^gfs\\.(\\d{8})/', 1), '%Y%m%d') AS DATE) AS d
               FROM cycle_manifest WHERE regexp_matches(key, '^gfs\\.\\d{8}/')),
runs AS (SELECT unnest(generate_series(min(d) + 1, max(d) + 1, INTERVAL 1 DAY))::DATE AS run_date FROM named),
cand AS (SELECT regexp_extract(key, '^gfs\\.(\\d{8})/', 1) AS cycle_date, regexp_extract(key, '^gfs\\.\\d{8}/(\\d{2})/', 1) AS cycle_hour,
                key, CAST(strptime(regexp_extract(key, '^gfs\\.(\\d{8})/', 1), '%Y%m%d') AS DATE) AS cday
         FROM cycle_manifest
         WHERE regexp_full_match(key, 'gfs\\.\\d{8}/(00|06|12|18)/atmos/gfs\\.t\\d{2}z\\.pgrb2\\.0p25\\.f000')
           AND regexp_extract(key, '^gfs\\.\\d{8}/(\\d{2})/', 1) = regexp_extract(key, 'gfs\\.t(\\d{2})z', 1)),
best AS (SELECT * FROM (SELECT r.run_date, c.cycle_date, c.cycle_hour, c.key,
                               row_number() OVER (PARTITION BY r.run_date ORDER BY c.cday DESC, c.cycle_hour DESC) AS rn
                        FROM runs r JOIN cand c ON c.cday BETWEEN r.run_date - 3 AND r.run_date - 1) t WHERE rn = 1)
SELECT r.run_date, b.cycle_date, b.cycle_hour, b.key FROM runs r LEFT JOIN best b USING (run_date)"""

DECODE_FORECAST_CYCLE = EXPAND_GRID_MESSAGES.replace(
    "FROM grid_messages m JOIN v USING (short_name, type_of_level, level))",
    """FROM grid_messages m JOIN v USING (short_name, type_of_level, level)
        WHERE (m.cycle_date, m.cycle_hour) IN (
          SELECT (regexp_extract(key, '^gfs\\.(\\d{8})/', 1), regexp_extract(key, '^gfs\\.\\d{8}/(\\d{2})/', 1))
          FROM cycle_manifest
          WHERE regexp_full_match(key, 'gfs\\.(20260628|20260627|20260626)/(00|06|12|18)/atmos/gfs\\.t\\d{2}z\\.pgrb2\\.0p25\\.f000')
            AND regexp_extract(key, '^gfs\\.\\d{8}/(\\d{2})/', 1) = regexp_extract(key, 'gfs\\.t(\\d{2})z', 1)
          ORDER BY key DESC LIMIT 1))""")

API_POLL_HEALTH = """
WITH t AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, parameter_id,
                  status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.results') = 'ARRAY', false) AS ok,
                  body FROM api_responses)
SELECT fetch_date, parameter_id, count(*) AS responses, count(*) FILTER (WHERE NOT ok) AS failed,
       coalesce(sum(CASE WHEN ok THEN json_array_length(body, '$.results') END), 0)::BIGINT AS results,
       coalesce(sum(CASE WHEN ok THEN (SELECT count(*) FROM unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS u(x)
                                       WHERE json_extract(x, '$.locationsId') IS NULL
                                          OR json_type(x, '$.locationsId') = 'NULL') END), 0)::BIGINT AS unknown_location
FROM t GROUP BY fetch_date, parameter_id"""

STATION_DATA_GAPS = _with(REFINED_READINGS) + """
, w AS (SELECT station_id, parameter, "timestamp", date_trunc('hour', timezone('UTC', "timestamp")) AS hour
        FROM refined_readings
        WHERE "timestamp" >= TIMESTAMPTZ '2026-06-22 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-06-29 00:00:00+00')
SELECT station_id, parameter, CAST(168 AS BIGINT) AS hours, count(DISTINCT hour) AS hours_with_data,
       CAST(168 - count(DISTINCT hour) AS BIGINT) AS missing_hours, min("timestamp") AS first_reading,
       max("timestamp") AS last_reading
FROM w GROUP BY station_id, parameter"""

WEATHER_CORRELATION = FACT_WITH + """
SELECT region, parameter, count(*) AS pairs, corr(actual_value, forecast_value) AS correlation
FROM fact
WHERE actual_value IS NOT NULL AND forecast_value IS NOT NULL AND NOT isnan(actual_value) AND NOT isnan(forecast_value)
GROUP BY region, parameter"""

HISTORY = """
history_rows AS (
  SELECT location, parameter, "timestamp", value, unit, latitude, longitude, 'live' AS source
  FROM refined_readings WHERE value <> -999
  UNION ALL
  SELECT 'loc_' || location_id, parameter, datetime_utc,
         CASE WHEN parameter = 'pm25' AND units = 'ppm' THEN value * 1000 ELSE value END,
         CASE WHEN parameter = 'pm25' AND units = 'ppm' THEN 'ug/m3' ELSE units END,
         latitude, longitude, 'archive'
  FROM typed_archive
  WHERE NOT shifted AND location_id IS NOT NULL AND value IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
history AS (
  SELECT * REPLACE (CASE WHEN unit = 'µg/m³' THEN 'ug/m3' ELSE unit END AS unit) FROM history_rows
  QUALIFY row_number() OVER (
    PARTITION BY location, parameter, "timestamp"
    ORDER BY source DESC, value, CASE WHEN unit = 'µg/m³' THEN 'ug/m3' ELSE unit END NULLS LAST, latitude, longitude) = 1)"""

UNIFIED_HISTORY = _with(REFINED_READINGS, CLEAN_ARCHIVE_CTE, HISTORY) + "SELECT * FROM history"

CHRONIC_EXPOSURE = _with(REFINED_READINGS, CLEAN_ARCHIVE_CTE, HISTORY) + """,
safe(parameter, safe_threshold) AS (
  VALUES ('pm25', 15.0), ('pm10', 45.0), ('o3', 100.0), ('no2', 40.0), ('so2', 20.0), ('co', 4000.0)),
days AS (
  SELECT location, parameter, CAST(timezone('UTC', "timestamp") AS DATE) AS day, avg(value) AS level
  FROM history WHERE "timestamp" IS NOT NULL AND unit = 'ug/m3' AND value >= 0 AND NOT isnan(value)
  GROUP BY 1, 2, 3),
marked AS (SELECT d.*, round(level, 12) > safe_threshold AS above FROM days d JOIN safe USING (parameter)),
-- days up to and with the day since the last calm or missing one, by comparing all pairs within a year
runs AS (
  SELECT a.location, a.parameter, a.day, count(*) AS length
  FROM marked a JOIN marked b ON a.location IS NOT DISTINCT FROM b.location AND a.parameter = b.parameter
       AND year(a.day) = year(b.day) AND b.day <= a.day AND a.above AND b.above
  WHERE (SELECT count(*) FROM marked c WHERE c.location IS NOT DISTINCT FROM a.location AND c.parameter = a.parameter
         AND c.above AND c.day BETWEEN b.day AND a.day) = a.day - b.day + 1
  GROUP BY 1, 2, 3)
SELECT m.location, m.parameter, CAST(year(m.day) AS INTEGER) AS year, count(*) AS days, avg(level) AS mean_level,
       count(*) FILTER (WHERE above) AS days_above, coalesce(max(length), 0) AS longest_run
FROM marked m LEFT JOIN runs r ON m.location IS NOT DISTINCT FROM r.location AND m.parameter = r.parameter AND m.day = r.day
GROUP BY 1, 2, 3"""

FORECAST_ERROR_BY_LEAD = _with(REFINED_READINGS) + """
SELECT f.parameter, CAST(floor(epoch(valid_time - issued_at) / 3600) AS INTEGER) AS lead_hours, count(*) AS pairs,
       avg(f.value - r.value) AS bias, avg(abs(f.value - r.value)) AS mean_abs_error,
       sqrt(avg((f.value - r.value) * (f.value - r.value))) AS rmse
FROM (SELECT * FROM concentration_forecast QUALIFY row_number() OVER (
        PARTITION BY location, parameter, issued_at, valid_time ORDER BY forecast_id DESC) = 1) f
JOIN refined_readings r ON f.location = r.location AND f.parameter = r.parameter
     AND r."timestamp" >= f.valid_time AND r."timestamp" < f.valid_time + INTERVAL 1 HOUR
WHERE issued_at <= valid_time AND isfinite(f.value) AND isfinite(r.value) AND f.value <> -999 AND r.value <> -999
  AND r.unit IN ('ug/m3', 'µg/m³')
GROUP BY 1, 2"""

SITE_CELL_SETS = _with(REFINED_READINGS, REFINED_FORECAST, PAIRS) + """,
site_sets AS (
  SELECT latitude, longitude,
         list({'grid_lat': grid_lat, 'grid_lon': grid_lon} ORDER BY grid_lat, grid_lon) AS cells
  FROM nearest GROUP BY 1, 2),
site_readings AS (
  SELECT latitude, longitude, count("timestamp") AS n FROM refined_readings GROUP BY 1, 2),
set_times AS (
  SELECT cells, count(DISTINCT (cycle_date, cycle_hour, forecast_time)) AS n
  FROM (SELECT DISTINCT cells, unnest(cells) AS cell FROM site_sets) s
  JOIN refined_forecast f ON f.grid_lat = cell.grid_lat AND f.grid_lon = cell.grid_lon AND variable = 'temp_2m'
  GROUP BY cells)
SELECT s.cells, count(*) AS sites, CAST(sum(r.n) AS BIGINT) AS readings, coalesce(any_value(t.n), 0) AS forecast_times
FROM site_sets s JOIN site_readings r USING (latitude, longitude) LEFT JOIN set_times t ON s.cells = t.cells
GROUP BY s.cells"""

# Queries whose result is another query's table (written and read back by their jobs).
REFRESH_FORECAST_CYCLE = REFINE_FORECAST
REFRESH_FACT_PARTITIONS = BUILD_FACT
COMPACT_TABLE = BUILD_FACT
REFINE_INCREMENTAL = REFINE_READINGS
READ_EVOLVED_FORECAST = PIVOT_WEATHER
BACKFILL_ARCHIVE = "SELECT * FROM archive_csv"
READ_JSON_RECORDS = ("SELECT location, parameter, value, unit, \"timestamp\", latitude, longitude, country, city, "
                     "source_name FROM raw_readings")

_QUERIES = {
    "refine_readings": REFINE_READINGS, "refine_readings_compat": REFINE_READINGS_COMPAT,
    "refine_forecast": REFINE_FORECAST, "refine_forecast_compat": REFINE_FORECAST_COMPAT,
    "radius_join": RADIUS_JOIN, "radius_join_wrapped": RADIUS_JOIN_WRAPPED, "nearest_grid_cells": NEAREST_GRID_CELLS,
    "station_cycle_weather": STATION_CYCLE_WEATHER, "build_fact": BUILD_FACT, "build_fact_wrapped": BUILD_FACT_WRAPPED,
    "fact_keep_unmatched": FACT_KEEP_UNMATCHED, "fact_all_variables": FACT_ALL_VARIABLES,
    "match_forecast_time": MATCH_FORECAST_TIME, "station_wind": STATION_WIND, "pivot_weather": PIVOT_WEATHER,
    "dim_station": DIM_STATION, "dim_date": DIM_DATE, "build_dimensions": BUILD_DIMENSIONS, "star_join": STAR_JOIN,
    "quality_report": QUALITY_REPORT, "quality_report_raw": QUALITY_REPORT_RAW, "build_lakehouse": BUILD_LAKEHOUSE,
    "duplicate_report": DUPLICATE_REPORT, "hazard_alerts_batch": HAZARD_ALERTS_BATCH,
    "threshold_exceedance": THRESHOLD_EXCEEDANCE, "clean_archive": CLEAN_ARCHIVE, "monthly_trend": MONTHLY_TREND,
    "coverage_table": COVERAGE_TABLE, "parameter_distribution_archive": PARAMETER_DISTRIBUTION_ARCHIVE,
    "parameter_distribution_fact": PARAMETER_DISTRIBUTION_FACT, "region_breakdown": REGION_BREAKDOWN,
    "level_trend_station": LEVEL_TREND_STATION, "level_trend_region": LEVEL_TREND_REGION,
    "forecast_vs_actual": FORECAST_VS_ACTUAL, "recent_measurements": RECENT_MEASUREMENTS,
    "dataset_summary": DATASET_SUMMARY, "exceedance_rate_region": EXCEEDANCE_RATE_REGION,
    "station_map": STATION_MAP, "current_station_levels": CURRENT_STATION_LEVELS, "stale_stations": STALE_STATIONS,
    "archive_vs_live_overlap": ARCHIVE_VS_LIVE_OVERLAP, "reading_arrival_lag": READING_ARRIVAL_LAG,
    "forecast_cycle_completeness": FORECAST_CYCLE_COMPLETENESS, "metric_alarms": METRIC_ALARMS,
    "flatten_api_results": FLATTEN_API_RESULTS, "expand_grid_messages": EXPAND_GRID_MESSAGES,
    "latest_available_cycle": LATEST_AVAILABLE_CYCLE, "decode_forecast_cycle": DECODE_FORECAST_CYCLE,
    "api_poll_health": API_POLL_HEALTH,
    "compact_table": COMPACT_TABLE,
    "refine_incremental": REFINE_INCREMENTAL,
    "read_json_records": READ_JSON_RECORDS,
    "station_data_gaps": STATION_DATA_GAPS, "weather_correlation": WEATHER_CORRELATION,
    "unified_history": UNIFIED_HISTORY, "chronic_exposure": CHRONIC_EXPOSURE,
    "forecast_error_by_lead": FORECAST_ERROR_BY_LEAD, "site_cell_sets": SITE_CELL_SETS,
    "levels_by_wind": LEVELS_BY_WIND,
}


def names() -> list[str]:
    return sorted(_QUERIES)


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return _QUERIES[name]


def all_queries() -> dict[str, str]:
    return dict(_QUERIES)
