"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``<folder>/<name>.parquet``), runs one job over the whole of its inputs and
returns the result as a DataFrame.  Jobs that write tables write them under a
fresh folder inside the cluster's shared checkpoint folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.parsing import date_path, event_date
from eventlake.operators.basic import conform_schema, filter_event_date, filter_event_type, flatten_structs
from eventlake.operators.dedupe import latest_version
from eventlake.operators.typed import typed_events
from eventlake.plans import (
    analytics,
    audits,
    graph,
    histories,
    incremental,
    ingest,
    loads,
    maintenance,
    requests,
    status,
    synthetic,
    warehouse,
)
from eventlake.registry import Registry, flat_schema_rows
from eventlake.sources import json_lines, sinks
from eventlake.sources.storage import NO_MARKERS, read_table, scratch_dir, stored, write_slices
from eventlake.streaming import lateness

# The daily run used by the busy-day jobs below: the log's busiest date.
BUSY_DAY = date(2024, 3, 29)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_log")


def _registry(spark: SparkSession, tables_dir: str) -> Registry:
    return Registry.from_table(read_table(spark, tables_dir, "event_kinds"))


def _roots(spark: SparkSession, label: str, registry: Registry) -> dict[str, str]:
    base = scratch_dir(spark, label)
    return {name: f"{base}/{name}" for name in registry.domains}


# --- row operators -----------------------------------------------------------


def filter_event_type_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payments leaving an account: domain 'transaction', type 'payment-from'."""
    return filter_event_type(_events(spark, tables_dir), "transaction", "payment-from")


def filter_event_date_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events whose time text names the busiest day, before any zone conversion."""
    return filter_event_date(_events(spark, tables_dir), BUSY_DAY)


def flatten_structs_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log with its nested payload expanded into flat columns."""
    return flatten_structs(_events(spark, tables_dir))


def conform_schema_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, flattened and cast to the account schema."""
    registry = _registry(spark, tables_dir)
    flat = flatten_structs(_events(spark, tables_dir))
    return conform_schema(flat, registry.domain("account").flat_schema(), on_missing="null")


def account_events_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account table of all account rows, versions and repeats included."""
    registry = _registry(spark, tables_dir)
    rows = filter_event_type(_events(spark, tables_dir), "account")
    return typed_events(rows, registry.domain("account"))


def transaction_events_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction table of all payment rows, versions and repeats included."""
    registry = _registry(spark, tables_dir)
    rows = filter_event_type(_events(spark, tables_dir), "transaction")
    return typed_events(rows, registry.domain("transaction"))


def latest_version_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each account event, keyed on event_id alone."""
    return latest_version(account_events_run(spark, tables_dir), keys=["event_id"])


def distinct_event_dates_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event dates of the log (null once for undated rows)."""
    return _events(spark, tables_dir).select(event_date("timestamp").alias("event_date")).distinct()


def date_partition_keys_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition values and yyyy/MM/dd/ path text of each event date."""
    dates = distinct_event_dates_run(spark, tables_dir).where(F.col("event_date").isNotNull())
    return dates.select(
        "event_date",
        date_path("event_date").alias("date_path"),
        F.year("event_date").alias("year"),
        F.month("event_date").alias("month"),
        F.dayofmonth("event_date").alias("day"),
    )


# --- loads ---------------------------------------------------------------------


def load_day_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load of payments into accounts on the busiest day; the slice read back."""
    registry = _registry(spark, tables_dir)
    roots = _roots(spark, "load-day", registry)
    result = loads.load_day(_events(spark, tables_dir), registry, "transaction", "payment-to", BUSY_DAY, roots["transaction"])
    return loads.written_rows(spark, registry, result)


def backfill_event_type_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of account status changes over every date; the rows written."""
    registry = _registry(spark, tables_dir)
    roots = _roots(spark, "backfill-type", registry)
    result = loads.backfill(_events(spark, tables_dir), registry, "account", roots["account"], ["status-change"])
    return loads.written_rows(spark, registry, result)


def backfill_domain_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the whole transaction domain; the table afterwards."""
    registry = _registry(spark, tables_dir)
    roots = _roots(spark, "backfill-domain", registry)
    result = loads.backfill(_events(spark, tables_dir), registry, "transaction", roots["transaction"])
    return loads.read_domain_table(spark, registry, "transaction", result.root)


def backfill_all_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of both domains; rows each written slice holds."""
    registry = _registry(spark, tables_dir)
    results = loads.backfill_all(_events(spark, tables_dir), registry, _roots(spark, "backfill-all", registry))
    reports = [loads.slice_report(spark, registry, r) for r in results.values()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def backfill_hourly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly backfill of payments into accounts; the rows written."""
    registry = _registry(spark, tables_dir)
    roots = _roots(spark, "backfill-hourly", registry)
    result = loads.backfill(
        _events(spark, tables_dir), registry, "transaction", roots["transaction"], ["payment-to"], hourly=True
    )
    return loads.written_rows(spark, registry, result)


def load_date_all_types_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled daily run on the busiest day: rows per registered type's slice."""
    registry = _registry(spark, tables_dir)
    roots = _roots(spark, "daily-run", registry)
    results = loads.load_date_all_types(_events(spark, tables_dir), registry, BUSY_DAY, roots)
    counts = None
    for (domain, event_type), result in results.items():
        n = loads.written_rows(spark, registry, result).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        part = n.select(F.lit(domain).alias("domain"), F.lit(event_type).alias("event_type"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# --- audits --------------------------------------------------------------------

# The cutoff of the incremental jobs: rows received from this instant on are new.
INCREMENTAL_CUTOFF = datetime(2024, 4, 10, tzinfo=timezone.utc)


def slice_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows into and out of de-duplication per slice."""
    return audits.slice_counts(_events(spark, tables_dir), _registry(spark, tables_dir))


def load_reconciliation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row of a full backfill accounted for."""
    return audits.load_reconciliation(_events(spark, tables_dir), _registry(spark, tables_dir))


def late_arrivals_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event date that arrived after the day was over."""
    return audits.late_arrivals(_events(spark, tables_dir))


def slices_touched_since_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slices an incremental load after the cutoff must rewrite."""
    return audits.slices_touched_since(_events(spark, tables_dir), _registry(spark, tables_dir), INCREMENTAL_CUTOFF)


def version_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once and their versions."""
    return audits.version_report(_events(spark, tables_dir))


def exact_duplicate_rows_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and redeliveries of raw events."""
    return audits.exact_duplicate_rows(_events(spark, tables_dir))


def tied_versions_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose latest versions tie on timestamp but differ in payload."""
    return audits.tied_versions(_events(spark, tables_dir), _registry(spark, tables_dir))


def cross_slice_event_ids_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a current row in more than one slice."""
    return audits.cross_slice_event_ids(_events(spark, tables_dir), _registry(spark, tables_dir))


def orphan_landed_slices_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed slices the current log has no rows for."""
    landed = {
        "account": read_table(spark, tables_dir, "landed_account"),
        "transaction": read_table(spark, tables_dir, "landed_transaction"),
    }
    return audits.orphan_landed_slices(_events(spark, tables_dir), _registry(spark, tables_dir), landed)


def store_drift_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the landed account table and a fresh load of its slices."""
    landed = read_table(spark, tables_dir, "landed_account")
    return audits.store_drift(_events(spark, tables_dir), _registry(spark, tables_dir), landed, "account")


def quarantine_invalid_events_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows no loader can place, written with their payload to a quarantine table."""
    registry = _registry(spark, tables_dir)
    folder = scratch_dir(spark, "quarantine") + "/invalid_events"
    bad = audits.quarantine_invalid_events(_events(spark, tables_dir), registry)
    bad.write.mode("overwrite").options(**NO_MARKERS).parquet(folder)
    return spark.read.parquet(folder).select("event_id", "timestamp", "domain", "event_type", "received_at", "reason")


def cast_failure_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values that become null when typed, per domain and column."""
    return audits.cast_failure_report(_events(spark, tables_dir), _registry(spark, tables_dir))


def timestamp_quality_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms of event time text and how many shift date when read as an instant."""
    return audits.timestamp_quality_report(_events(spark, tables_dir))


def domain_type_mismatches_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregistered domain and type pairs with their normalised match."""
    return audits.domain_type_mismatches(spark, _events(spark, tables_dir), _registry(spark, tables_dir))


def event_log_profile_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts, distinct counts and length range of every raw text column."""
    return audits.event_log_profile(_events(spark, tables_dir))


def restated_payment_totals_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's payment totals as first loaded at midnight, and now."""
    return audits.restated_payment_totals(_events(spark, tables_dir), _registry(spark, tables_dir))


def slice_freshness_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest loaded date per event type, and how late its events arrived."""
    landed = {
        "account": read_table(spark, tables_dir, "landed_account"),
        "transaction": read_table(spark, tables_dir, "landed_transaction"),
    }
    return audits.slice_freshness(_events(spark, tables_dir), _registry(spark, tables_dir), landed)


# --- analytics -----------------------------------------------------------------


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.current_rows(_events(spark, tables_dir), _registry(spark, tables_dir), "transaction")


def daily_payment_totals_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and total of current payments per payment type."""
    return analytics.daily_payment_totals(_payments(spark, tables_dir))


def account_current_status_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's current status."""
    return analytics.account_current_status(_events(spark, tables_dir), _registry(spark, tables_dir))


def status_transition_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each status transition among current status changes."""
    registry = _registry(spark, tables_dir)
    changes = analytics.current_rows(_events(spark, tables_dir), registry, "account", ["status-change"])
    return analytics.status_transition_counts(changes)


def invalid_status_transitions_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current account events that break their type's status rules."""
    registry = _registry(spark, tables_dir)
    return analytics.invalid_status_transitions(analytics.current_rows(_events(spark, tables_dir), registry, "account"))


def hot_accounts_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest payment accounts per day."""
    return analytics.hot_accounts_daily(_payments(spark, tables_dir))


def account_payment_flows_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and amount per paying and receiving account pair."""
    return analytics.account_payment_flows(_payments(spark, tables_dir))


def account_net_flow_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, paid and net money per account."""
    return analytics.account_net_flow(_payments(spark, tables_dir))


def approx_distinct_accounts_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per day."""
    return analytics.approx_distinct_accounts_daily(_events(spark, tables_dir))


def approx_amount_quantiles_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated amount quantiles per payment type."""
    return analytics.approx_amount_quantiles(_payments(spark, tables_dir))


def approx_heavy_accounts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts owning at least one percent of all events."""
    return analytics.approx_heavy_accounts(_events(spark, tables_dir))


# Seed of the inspection sample, so that reruns show the same rows.
SAMPLE_SEED = 20240329


def sample_slices_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-percent sample of the current payment table."""
    key = ["event_type", "year", "month", "day", "event_id"]
    return analytics.sample_rows(_payments(spark, tables_dir), 0.01, SAMPLE_SEED, key)


def payment_amount_anomalies_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust score of each current payment's amount against its account's history."""
    return analytics.payment_amount_anomalies(_payments(spark, tables_dir))


def payment_velocity_alerts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with more payments in one rolling hour than one and a half times their daily mean."""
    return analytics.payment_velocity_alerts(_payments(spark, tables_dir))


def account_status_history_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which status every account held from when until when."""
    return status.account_status_history(analytics.current_rows(_events(spark, tables_dir), _registry(spark, tables_dir), "account"))


def payment_account_status_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current payments with the status that both accounts had at payment time."""
    payments = stored(_payments(spark, tables_dir), "payments")
    history = stored(account_status_history_run(spark, tables_dir), "status-history")
    return status.payment_account_status(payments, history)


def daily_volume_forecast_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily event counts per event type, from the loaded history."""
    registry = _registry(spark, tables_dir)
    events = _events(spark, tables_dir)
    history = None
    for name in registry.domains:
        rows = analytics.current_rows(events, registry, name)
        part = rows.groupBy("event_type", F.make_date("year", "month", "day").alias("event_date")).agg(
            F.count(F.lit(1)).alias("events")
        )
        history = part if history is None else history.unionByName(part)
    return analytics.daily_volume_forecast(history)


# --- delivered JSON lines ------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_lines")


def scan_event_log_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line parsed with the declared schema; non-objects kept as corrupt records."""
    return json_lines.scan_lines(_lines(spark, tables_dir), _registry(spark, tables_dir)).drop("file_name", "line_no")


def quarantine_corrupt_lines_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that are not a JSON object, written to a quarantine folder, with the reason."""
    folder = scratch_dir(spark, "quarantine") + "/lines"
    ingest.quarantine_lines(_lines(spark, tables_dir), folder)
    return spark.read.parquet(folder).select("line_id", "file_name", "line_no", "line", "problem")


def json_schema_inference_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type and line count of every field path in the delivered lines."""
    return json_lines.infer_field_types(_lines(spark, tables_dir))


def schema_drift_fields_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregistered keys in delivered lines and registered payload keys they omit."""
    return json_lines.schema_drift(_lines(spark, tables_dir), _registry(spark, tables_dir))


def backfill_all_from_json_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end load of delivered lines into both domain tables; the transaction table."""
    registry = _registry(spark, tables_dir)
    base = scratch_dir(spark, "from-json")
    roots = {name: f"{base}/{name}" for name in registry.domains}
    result = ingest.backfill_all_from_lines(spark, _lines(spark, tables_dir), registry, roots, f"{base}/staged")
    return loads.read_domain_table(spark, registry, "transaction", result.loads["transaction"].root)


# --- incremental loads, requests and the warehouse ------------------------------


def _stored_table(spark: SparkSession, tables_dir: str, name: str, domain: str, root: str) -> str:
    """Copy a stored domain table into a partitioned root this run may rewrite."""
    registry = _registry(spark, tables_dir)
    cols = loads.table_columns(registry, domain)
    write_slices(read_table(spark, tables_dir, name).select(*cols), root)
    return root


def incremental_slice_merge_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge account rows received since the cutoff into the stored account table."""
    registry = _registry(spark, tables_dir)
    base = scratch_dir(spark, "merge")
    root = _stored_table(spark, tables_dir, "landed_account", "account", f"{base}/account")
    batch = incremental.slice_form(
        incremental.batch_rows(_events(spark, tables_dir), registry, "account", received_from=INCREMENTAL_CUTOFF)
    )
    incremental.merge_into_slices(spark, registry, "account", root, batch)
    return loads.read_domain_table(spark, registry, "account", root)


def upsert_by_event_id_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert account rows received since the cutoff, one row per event_id across slices."""
    registry = _registry(spark, tables_dir)
    base = scratch_dir(spark, "upsert")
    root = _stored_table(spark, tables_dir, "landed_account", "account", f"{base}/account")
    batch = incremental.slice_form(
        incremental.batch_rows(_events(spark, tables_dir), registry, "account", received_from=INCREMENTAL_CUTOFF)
    )
    incremental.upsert_by_event_id(spark, registry, "account", root, batch)
    return loads.read_domain_table(spark, registry, "account", root)


def reload_late_slices_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every earlier slice that received rows since the last daily run."""
    registry = _registry(spark, tables_dir)
    events = _events(spark, tables_dir)
    roots = _roots(spark, "reload", registry)
    out = None
    for domain in registry.domains:
        late = incremental.late_slices(events, registry, domain, INCREMENTAL_CUTOFF)
        incremental.reload_slices(spark, events, registry, domain, roots[domain], late)
        table = loads.read_domain_table(spark, registry, domain, roots[domain])
        counts = table.groupBy("event_type", F.make_date("year", "month", "day").alias("event_date")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        part = late.join(counts, on=["event_type", "event_date"], how="left").select(
            F.lit(domain).alias("domain"), "event_type", "event_date", F.coalesce("rows", F.lit(0)).alias("rows"), "late_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def resume_backfill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the interrupted backfill its journal describes; the slices it wrote."""
    registry = _registry(spark, tables_dir)
    base = scratch_dir(spark, "resume")
    journal = f"{base}/journal"
    read_table(spark, tables_dir, "load_journal").write.options(**NO_MARKERS).parquet(journal)
    roots = {name: f"{base}/{name}" for name in registry.domains}
    return incremental.resume_backfill(spark, _events(spark, tables_dir), registry, journal, roots)


def validate_load_request_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load request checked, with the first problem found."""
    checked = requests.validate_requests(read_table(spark, tables_dir, "load_requests"), _registry(spark, tables_dir))
    return checked.select("request_id", "valid", "problem")


def run_load_requests_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load request run against the log, invalid ones skipped."""
    registry = _registry(spark, tables_dir)
    roots = _roots(spark, "requests", registry)
    return requests.run_requests(
        spark, read_table(spark, tables_dir, "load_requests"), _events(spark, tables_dir), registry, roots
    )


# Accounts closed before this instant may no longer be kept.
RETENTION_CUTOFF = datetime(2024, 3, 15, tzinfo=timezone.utc)


def purge_closed_accounts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events of accounts closed before the retention date deleted; the slices that lost rows."""
    base = scratch_dir(spark, "purge")
    account_root = _stored_table(spark, tables_dir, "landed_account", "account", f"{base}/account")
    payment_root = _stored_table(spark, tables_dir, "landed_transaction", "transaction", f"{base}/transaction")
    return maintenance.purge_closed_accounts(spark, _registry(spark, tables_dir), account_root, payment_root, RETENTION_CUTOFF)


def publish_warehouse_tables_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tables written as domain roots and registered in the catalog by name."""
    registry = _registry(spark, tables_dir)
    base = scratch_dir(spark, "warehouse")
    database = "eventlake_" + base.rsplit("-", 1)[-1]
    tables = {}
    for domain, name in (("account", "landed_account"), ("transaction", "landed_transaction")):
        root = _stored_table(spark, tables_dir, name, domain, f"{base}/{domain}")
        tables[domain] = warehouse.register_table(
            spark, database, domain, root, registry.domain(domain).flat_schema()
        )
    return warehouse.slice_counts_by_name(spark, tables)


def sink_parquet_overwrite_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored account table written twice to one folder; the folder read back."""
    folder = scratch_dir(spark, "parquet") + "/account"
    table = read_table(spark, tables_dir, "landed_account")
    sinks.write_parquet_overwrite(table, folder)
    sinks.write_parquet_overwrite(table, folder)
    return spark.read.schema(table.schema).parquet(folder)


def sink_event_log_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored account table written out as a raw JSON Lines log; its lines."""
    registry = _registry(spark, tables_dir)
    folder = scratch_dir(spark, "event-log") + "/account"
    payload = list(registry.domain("account").payload_fields)
    sinks.write_event_log(read_table(spark, tables_dir, "landed_account"), folder, payload)
    return sinks.read_event_log_lines(spark, folder)


# The week the range scan reads back.
SCAN_START, SCAN_END = date(2024, 3, 1), date(2024, 3, 7)


def scan_partitioned_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A week of status changes read back from the partitioned account table."""
    registry = _registry(spark, tables_dir)
    root = _stored_table(spark, tables_dir, "landed_account", "account", scratch_dir(spark, "scan") + "/account")
    table = loads.read_domain_table(spark, registry, "account", root)
    return sinks.scan_range(table, "status-change", SCAN_START, SCAN_END)


# --- synthetic logs -------------------------------------------------------------

# The demo log: seed, number of events and first day.
DEMO_SEED, DEMO_EVENTS, DEMO_START = 123, 10_000, date(2024, 10, 10)


def generate_envelopes_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded event envelopes of the demo log, typed by the registry."""
    return synthetic.envelopes(spark, _registry(spark, tables_dir), DEMO_SEED, DEMO_EVENTS)


def generate_timeline_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps and times of the demo log's events."""
    env = synthetic.envelopes(spark, _registry(spark, tables_dir), DEMO_SEED, DEMO_EVENTS)
    start = datetime(DEMO_START.year, DEMO_START.month, DEMO_START.day, tzinfo=timezone.utc)
    return synthetic.timeline(env, DEMO_SEED, start).select("row_id", "gap_seconds", "timestamp")


def generate_account_payloads_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of the demo log's account events."""
    return synthetic.account_payloads(spark, _registry(spark, tables_dir), DEMO_SEED, DEMO_EVENTS)


def generate_transaction_payloads_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of the demo log's payment events."""
    return synthetic.transaction_payloads(spark, _registry(spark, tables_dir), DEMO_SEED, DEMO_EVENTS)


def _read_generated(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_structs(spark.read.schema(synthetic.generated_schema()).json(folder))


def generate_event_log_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo log written as JSON Lines, read back flattened."""
    folder = scratch_dir(spark, "generated") + "/raw_events"
    lines = synthetic.event_lines(spark, _registry(spark, tables_dir), DEMO_SEED, DEMO_EVENTS, DEMO_START)
    synthetic.write_event_log(lines, folder)
    return _read_generated(spark, folder)


def generate_and_backfill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end demo: generate the log, then backfill both domain tables from it."""
    registry = _registry(spark, tables_dir)
    base = scratch_dir(spark, "demo")
    folder = f"{base}/raw_events"
    synthetic.write_event_log(synthetic.event_lines(spark, registry, DEMO_SEED, DEMO_EVENTS, DEMO_START), folder)
    events = spark.read.schema(registry.raw_schema()).json(folder)
    results = loads.backfill_all(events, registry, {name: f"{base}/{name}" for name in registry.domains})
    reports = [loads.slice_report(spark, registry, r) for r in results.values()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def append_event_log_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo log written, then a second batch appended continuing rows and times."""
    registry = _registry(spark, tables_dir)
    folder = scratch_dir(spark, "appended") + "/raw_events"
    synthetic.write_event_log(synthetic.event_lines(spark, registry, DEMO_SEED, DEMO_EVENTS, DEMO_START), folder)
    last = spark.read.schema(synthetic.generated_schema()).json(folder).agg(F.max("timestamp")).collect()[0][0]
    last_time = datetime.fromisoformat(last).replace(tzinfo=timezone.utc)
    more = synthetic.event_lines(spark, registry, DEMO_SEED, DEMO_EVENTS, DEMO_START, DEMO_EVENTS, last_time)
    synthetic.write_event_log(more, folder, mode="append")
    return spark.read.schema(synthetic.generated_schema()).json(folder).select("event_id", "timestamp", "domain", "event_type")


def generate_account_histories_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A log as large as the stored one in which accounts have coherent histories, written and read back."""
    folder = scratch_dir(spark, "histories") + "/raw_events"
    n = _events(spark, tables_dir).count()
    synthetic.write_event_log(histories.history_lines(spark, _registry(spark, tables_dir), DEMO_SEED, n, DEMO_START), folder)
    return _read_generated(spark, folder)


# --- lateness ---------------------------------------------------------------------


def stream_late_rows_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrived more than a day behind the stream's high mark, written to a side table."""
    folder = scratch_dir(spark, "late-rows") + "/late"
    lateness.late_rows(_events(spark, tables_dir)).write.mode("overwrite").options(**NO_MARKERS).parquet(folder)
    return spark.read.parquet(folder)


def payment_account_components_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked by current payments, labelled by their component's smallest account id."""
    return graph.connected_components(graph.payment_links(_payments(spark, tables_dir)))


def registry_flat_schema_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered domain's flat output schema, column by column."""
    return flat_schema_rows(read_table(spark, tables_dir, "event_kinds"))


def account_balance_timeline_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running balance of every account after each current payment."""
    return analytics.account_balance_timeline(_payments(spark, tables_dir))
