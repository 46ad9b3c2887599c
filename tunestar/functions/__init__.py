"""Column expressions built from Spark's built-in functions (no Python UDFs)."""
from tunestar.functions.text import (
    blank_to_null,
    decimal_text_ok,
    int_text,
    int_text_ok,
    truncate_utf8,
    user_id_of,
)
from tunestar.functions.time import (
    calendar_names,
    epoch_seconds,
    iso_week,
    millis_to_second,
    millis_to_timestamp,
    start_time_text,
    sunday_week,
    weekday_number,
)

__all__ = [
    "blank_to_null", "calendar_names", "decimal_text_ok", "epoch_seconds", "int_text",
    "int_text_ok", "iso_week", "millis_to_second", "millis_to_timestamp",
    "start_time_text", "sunday_week", "truncate_utf8", "user_id_of", "weekday_number",
]
