"""Small raw event logs built by the tests, in the shape of the delivered log."""

from __future__ import annotations

import datetime as dt

from eventlake.registry import Registry

RAW_SCHEMA = Registry.default().raw_schema()
LOG_SCHEMA = RAW_SCHEMA.add("received_at", "timestamp")

ARRIVED = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)


def payment(event_id, ts, event_type="payment-to", amount="1.00", to="7", frm="8", domain="transaction", received=ARRIVED):
    data = (event_id and "1", None, None, None, to, frm, amount, None)
    return (event_id, ts, domain, event_type, data, received)


def account(event_id, ts, event_type="status-change", old="OPEN", new="CLOSED", ident="42", domain="account", received=ARRIVED):
    data = (ident, old, new, "made-up reason", None, None, None, None)
    return (event_id, ts, domain, event_type, data, received)


def log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)
