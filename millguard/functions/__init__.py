"""Column -> Column building blocks shared by batch and streaming jobs."""

from millguard.functions.numeric import as_double, as_long, nan_to_null, r2, round_to, to_celsius
from millguard.functions.rules import (
    alert_message,
    alert_reason,
    alert_severity,
    critical_wear_flag,
    failure_flag,
    health_status,
    high_speed_flag,
    stream_alert_status,
)
from millguard.functions.randomness import hash_bits, unit_uniform
from millguard.functions.encode import JSON_OPTIONS, encode_json
from millguard.functions.time import utc_date, utc_hour

__all__ = [
    "as_double", "as_long", "nan_to_null", "r2", "round_to", "to_celsius", "utc_date", "utc_hour",
    "alert_message", "alert_reason", "alert_severity", "critical_wear_flag", "failure_flag",
    "health_status", "high_speed_flag", "stream_alert_status",
    "hash_bits", "unit_uniform", "JSON_OPTIONS", "encode_json",
]
