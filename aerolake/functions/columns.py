"""Scalar Column expressions. Everything here compiles to JVM expressions (no Python UDFs),
so it stays inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake import constants as K


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def station_id(location: Column | str = "location", country: Column | str = "country") -> Column:
    """Location and country joined by '_': a null country is skipped, an empty one leaves '_'."""
    return F.concat_ws("_", _c(location), _c(country))


def parse_timestamp(text: Column | str) -> Column:
    """ISO-8601 text (``Z``, ``+00:00``, fractional seconds, other offsets) to a timestamp.

    Text that is not a whole date and time (empty, ``12:00``, ``2024``) gives null instead of failing
    under ANSI mode or being completed with today's date. Text without an offset is read in the
    session time zone, which the jobs pin to UTC."""
    text = _c(text)
    return F.when(text.rlike(r"^\s*[+-]?\d{4,6}-\d{1,2}-\d{1,2}[T ]\d{1,2}:"), F.try_to_timestamp(text))


def snap_coordinate(x: Column | str, places: int = 2) -> Column:
    """Round a coordinate half-up to ``places`` decimals."""
    return F.round(_c(x), places)


def wrap_longitude(lon: Column | str) -> Column:
    """Bring a 0..360 longitude into (-180, 180]: values above 180 lose 360; 180 itself stays."""
    lon = _c(lon)
    return F.when(lon > 180.0, lon - 360.0).otherwise(lon)


def planar_distance(lat1, lon1, lat2, lon2, wrap: bool = False) -> Column:
    """Planar distance in degrees, ``sqrt(dlat^2 + dlon^2)``.

    With ``wrap`` the longitude difference goes the short way round the globe."""
    dlat = _c(lat1) - _c(lat2)
    dlon = _lon_delta(lon1, lon2, wrap)
    return F.sqrt(dlat * dlat + dlon * dlon)


def _lon_delta(lon1, lon2, wrap: bool) -> Column:
    if not wrap:
        return _c(lon1) - _c(lon2)
    a = F.abs(_c(lon1) - _c(lon2))
    return F.least(a, F.lit(360.0) - a)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = K.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km: ``2R * atan2(sqrt(a), sqrt(1 - a))``."""
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = F.radians(_c(lat2) - _c(lat1))
    dlmb = F.radians(_c(lon2) - _c(lon1))
    s1, s2 = F.sin(dphi / 2.0), F.sin(dlmb / 2.0)
    a = s1 * s1 + F.cos(phi1) * F.cos(phi2) * s2 * s2
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def idw_weight(km: Column | str, power: int = K.IDW_POWER) -> Column:
    """Inverse-distance weight ``1 / km^power``; null at zero distance (exact hits are handled
    by the interpolation itself, never by an infinite weight)."""
    km = _c(km)
    w = F.lit(1.0) / (km * km) if power == 2 else F.lit(1.0) / F.pow(km, float(power))
    return F.when(km > 0.0, w)


def idw_weight_compat(km: Column | str, power: int = K.IDW_POWER) -> Column:
    """The legacy weighting: ``1 / km^power`` but exactly 1.0 at zero distance."""
    km = _c(km)
    w = F.lit(1.0) / (km * km) if power == 2 else F.lit(1.0) / F.pow(km, float(power))
    return F.when(km > 0.0, w).otherwise(F.lit(1.0))


def assign_region(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Region label from exclusive lat/lon boxes; ``unknown`` for a null coordinate, ``other``
    when no box holds the point."""
    lat, lon = _c(lat), _c(lon)
    expr = F.when(lat.isNull() | lon.isNull(), F.lit(K.REGION_UNKNOWN))
    for name, la0, la1, lo0, lo1 in K.REGIONS:
        expr = expr.when((lat > la0) & (lat < la1) & (lon > lo0) & (lon < lo1), F.lit(name))
    return expr.otherwise(F.lit(K.REGION_OTHER))


def event_date(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of a timestamp in the session zone (UTC); null stays null."""
    return F.date_format(_c(ts), "yyyy-MM-dd")


def iso_utc(ts: Column | str) -> Column:
    """A timestamp as ISO text ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def cycle_start(cycle_date: Column | str, cycle_hour: Column | str, date_format: str = "yyyy-MM-dd") -> Column:
    """Start instant of a forecast cycle from its date text and two-digit hour."""
    return F.try_to_timestamp(
        F.concat(_c(cycle_date), F.lit(" "), F.lpad(_c(cycle_hour).cast("string"), 2, "0")),
        F.lit(f"{date_format} HH"),
    )


def forecast_valid_time(cycle_date: Column | str, cycle_hour: Column | str, step_hours: Column | str,
                        date_format: str = "yyyyMMdd") -> Column:
    """Cycle start plus the step in hours, as ISO ``...Z`` text."""
    start = cycle_start(cycle_date, cycle_hour, date_format)
    return iso_utc(F.timestamp_add("HOUR", _c(step_hours), start))


def pollutant_code(parameter_id: Column | str) -> Column:
    """API parameter id to pollutant code; unknown ids give null."""
    pairs = []
    for pid, code, *_ in K.POLLUTANTS:
        pairs += [F.lit(pid), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), _c(parameter_id).cast("int"))


def pm25_band(value: Column | str) -> Column:
    """Colour band of a PM2.5 concentration: green < 12 <= yellow < 35 <= orange <= 55 < red.

    Null and NaN give null."""
    v = _c(value)
    (g, g_hi), (y, y_hi), (o, o_hi) = K.PM25_BANDS
    return (F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string"))
            .when(v < g_hi, F.lit(g))
            .when(v < y_hi, F.lit(y))
            .when(v <= o_hi, F.lit(o))
            .otherwise(F.lit(K.PM25_BAND_ABOVE)))


def wind_speed(u: Column | str, v: Column | str) -> Column:
    """Wind speed from u and v components."""
    return F.sqrt(_c(u) * _c(u) + _c(v) * _c(v))


def wind_direction(u: Column | str, v: Column | str) -> Column:
    """Meteorological bearing the wind blows from, in [0, 360); 0 when both components are 0."""
    deg = F.degrees(F.atan2(-_c(u), -_c(v)))
    d = F.pmod(deg, F.lit(360.0))
    # atan2(-0.0, -0.0) is -180 or 180 depending on signed zeros; calm air has direction 0.
    return F.when(_c(u).isNull() | _c(v).isNull(), F.lit(None).cast("double")).when(
        (_c(u) == 0.0) & (_c(v) == 0.0), F.lit(0.0)).otherwise(F.when(d >= 360.0, d - 360.0).otherwise(d))


def shortest_decimal(value: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, in plain notation with at least one
    fractional digit (``187.3``, ``200.0``, ``10000000.0``).

    Spark prints large and tiny doubles in scientific notation (``1.0E7``); this rewrites that form
    to plain digits with string functions only."""
    s = _c(value).cast("string")
    sci = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac = F.regexp_extract(s, sci, 3)
    exp = F.regexp_extract(s, sci, 4).cast("int")
    digits = F.when(frac == "0", lead).otherwise(F.concat(lead, frac))
    n = F.length(digits)
    pos = F.concat(
        F.when(n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, n))))
    neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, pos).otherwise(neg))
    return F.when(s.rlike(sci), plain).otherwise(s)


def alert_subject(location: Column | str = "location") -> Column:
    """Subject line of a hazard alert."""
    return F.concat(F.lit(K.ALERT_SUBJECT_PREFIX), _c(location))


def alert_message(parameter: Column | str = "parameter", value: Column | str = "value",
                  location: Column | str = "location") -> Column:
    """Body of a hazard alert: ``Hazardous <parameter> reading of <value> detected in <location>``."""
    return F.concat(F.lit("Hazardous "), _c(parameter), F.lit(" reading of "), shortest_decimal(value),
                    F.lit(" detected in "), _c(location))


def encode_record(fields: list[str]) -> Column:
    """One flat JSON object of ``fields`` (nulls written as JSON null) plus a newline, as UTF-8 bytes."""
    obj = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return F.encode(F.concat(obj, F.lit("\n")), "UTF-8")


def json_fields(text: Column | str) -> Column:
    """The top-level fields of a JSON object as a string map, or null when the text is not one
    well-formed JSON object. NaN and Infinity tokens are accepted as numbers."""
    # as the only element of an array: text after the object, or a second one, is an error there
    objects = F.from_json(F.concat(F.lit("["), _c(text), F.lit("]")), "array<map<string,string>>",
                          {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object."""
    return F.coalesce(json_fields(text).isNotNull(), F.lit(False))
