"""DataFrame operators composed by the load jobs."""

from eventlake.operators.basic import conform_schema, filter_event_date, filter_event_type, flatten_structs
from eventlake.operators.dedupe import latest_version
from eventlake.operators.typed import domain_rows, slice_rows, typed_events

__all__ = [
    "conform_schema",
    "domain_rows",
    "filter_event_date",
    "filter_event_type",
    "flatten_structs",
    "latest_version",
    "slice_rows",
    "typed_events",
]
