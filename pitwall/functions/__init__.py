"""Column expressions shared by the plans: keys, parsing and time arithmetic."""

from pitwall.functions.keys import surrogate_key, utc_text
from pitwall.functions.parsing import seconds_from_text, wind_cardinal
from pitwall.functions.time import (
    local_text_to_utc,
    offset_interval,
    run_id_text,
)

__all__ = [
    "surrogate_key",
    "utc_text",
    "seconds_from_text",
    "wind_cardinal",
    "local_text_to_utc",
    "offset_interval",
    "run_id_text",
]
