"""Column expressions shared by the jobs."""

from eventlens.functions.predicates import (
    is_exactly,
    is_not_exactly,
    not_static_asset,
    has_tx_id,
)
from eventlens.functions.time import (
    duration_micros,
    event_time_millis,
    event_time_seconds,
    log_time,
    utc_date,
    utc_text,
)

__all__ = [
    "duration_micros",
    "event_time_millis",
    "event_time_seconds",
    "has_tx_id",
    "is_exactly",
    "is_not_exactly",
    "log_time",
    "not_static_asset",
    "utc_date",
    "utc_text",
]
