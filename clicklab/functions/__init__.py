"""Column expressions. Everything here builds JVM-side expressions, no Python UDFs."""

from clicklab.functions.casts import (
    blank_to_null,
    clean_label,
    strip_ws,
    to_id,
    to_int,
    to_number,
    to_ts,
)
from clicklab.functions.events import (
    add_days,
    decode_properties,
    duration_seconds,
    encode_properties,
    event_day,
    micros_between,
    net_revenue,
    normalize_event_name,
)
from clicklab.functions.stats import (
    chi2_sf,
    normal_quantile,
    normal_two_sided_p,
    student_t_quantile,
    student_t_two_sided_p,
)

__all__ = [
    "add_days", "blank_to_null", "decode_properties", "encode_properties", "chi2_sf", "clean_label", "duration_seconds", "event_day",
    "micros_between", "net_revenue", "normal_quantile", "normal_two_sided_p",
    "normalize_event_name", "strip_ws", "student_t_quantile",
    "student_t_two_sided_p", "to_id", "to_int", "to_number", "to_ts",
]
