"""Scalar Column functions of the domain."""

from aerolake.functions.columns import (
    alert_message, alert_subject, assign_region, cycle_start, encode_record, event_date,
    forecast_valid_time, haversine_km, idw_weight, idw_weight_compat, is_json_object, iso_utc, json_fields,
    parse_timestamp, planar_distance, pm25_band, pollutant_code, shortest_decimal, snap_coordinate,
    station_id, wind_direction, wind_speed, wrap_longitude,
)

__all__ = [
    "alert_message", "alert_subject", "assign_region", "cycle_start", "encode_record", "event_date",
    "forecast_valid_time", "haversine_km", "idw_weight", "idw_weight_compat", "is_json_object",
    "iso_utc", "json_fields", "parse_timestamp", "planar_distance", "pm25_band", "pollutant_code",
    "shortest_decimal", "snap_coordinate", "station_id", "wind_direction", "wind_speed",
    "wrap_longitude",
]
