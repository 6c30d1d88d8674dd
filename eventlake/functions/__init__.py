"""Scalar column functions: event dates, instants, typed payload values, paths."""

from eventlake.functions.parsing import (
    amount_of,
    bigint_of,
    date_path,
    event_date,
    event_hour,
    instant,
    int_of,
    json_problem,
    strip_space,
    utc_midnight,
)

__all__ = [
    "amount_of",
    "bigint_of",
    "date_path",
    "event_date",
    "event_hour",
    "instant",
    "int_of",
    "json_problem",
    "strip_space",
    "utc_midnight",
]
