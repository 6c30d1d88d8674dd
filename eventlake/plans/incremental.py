"""Incremental loads: merging new rows into existing slices, upserts, reloads and resumes.

All of these rewrite a set of slices that a small driver-side list names
(slice keys are bounded by dates x registered types, never by row volume).
Merges and upserts stage the new contents of all touched slices before they
replace any (:func:`eventlake.sources.storage.replace_slices`), so a job that
stops part-way leaves the table wholly old or wholly new to the library's
readers, and the next job completes what was staged.  Rerunning with the same
input rewrites the same contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.parsing import utc_literal
from eventlake.operators.dedupe import latest_version
from eventlake.operators.typed import EVENT_DATE, domain_rows, slice_rows
from eventlake.plans.loads import read_domain_table
from eventlake.registry import Registry
from eventlake.sources.storage import NO_MARKERS, SLICE_COLUMNS, finish_swaps, replace_slices, stored, write_slices

SLICE_KEY = list(SLICE_COLUMNS)


def _instant(value: datetime | str) -> Column:
    return utc_literal(value)


def _slice_list(df: DataFrame) -> list[tuple]:
    """Distinct slice keys of ``df``; bounded by dates x registered types."""
    return [tuple(r) for r in df.select(*SLICE_KEY).distinct().collect()]


def _slices_df(spark: SparkSession, keys: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(keys), "year int, month int, day int, event_type string")


def _rows_of_slices(typed: DataFrame, keys: DataFrame) -> DataFrame:
    """Dated rows of the given slices only, so that no other slice is de-duplicated."""
    wanted = keys.select("event_type", F.make_date("year", "month", "day").alias(EVENT_DATE))
    return typed.join(wanted, ["event_type", EVENT_DATE], "left_semi").select(*typed.columns)


def batch_rows(
    events: DataFrame,
    registry: Registry,
    domain: str,
    received_from: datetime | str | None = None,
    received_before: datetime | str | None = None,
) -> DataFrame:
    """Typed, dated rows of a domain received within [from, before), in slice form.

    Columns: the domain's flat schema, year, month, day and received_at.
    """
    raw = events
    if received_from is not None:
        raw = raw.where(F.col("received_at") >= _instant(received_from))
    if received_before is not None:
        raw = raw.where(F.col("received_at") < _instant(received_before))
    return domain_rows(raw, registry, domain, keep_columns=["received_at"])


def slice_form(typed: DataFrame) -> DataFrame:
    """Dated typed rows with the event date split into year, month and day."""
    data = [c for c in typed.columns if c not in (EVENT_DATE,)]
    return typed.where(F.col(EVENT_DATE).isNotNull()).select(
        *data,
        F.year(EVENT_DATE).alias("year"),
        F.month(EVENT_DATE).alias("month"),
        F.dayofmonth(EVENT_DATE).alias("day"),
    )


@dataclass
class MergeResult:
    root: str
    slices: list[tuple]


def merge_into_slices(
    spark: SparkSession,
    registry: Registry,
    domain: str,
    root: str,
    batch: DataFrame,
) -> MergeResult:
    """Merge a batch of new rows into the slices it touches.

    ``batch`` holds typed rows with year, month and day.  Each touched slice
    becomes its existing rows plus the batch's rows, reduced to one current
    row per event_id (all null ids one group); other slices are not read or
    written.
    """
    finish_swaps(spark, root)
    table = read_domain_table(spark, registry, domain, root)
    # Written once: the batch is read for its slices and again for the merge.
    batch = stored(batch.select(*table.columns), "batch")
    touched = _slice_list(batch)
    if not touched:
        return MergeResult(root, [])
    keys = _slices_df(spark, touched)
    existing = table.join(keys, on=SLICE_KEY, how="left_semi")
    later = [c for c in table.columns if c not in ("timestamp", "event_id", "event_type", "year", "month", "day")]
    merged = latest_version(existing.unionByName(batch), keys=SLICE_KEY + ["event_id"], tiebreak=later)
    replace_slices(merged, root, _slices_df(spark, touched))
    return MergeResult(root, touched)


def upsert_by_event_id(
    spark: SparkSession,
    registry: Registry,
    domain: str,
    root: str,
    batch: DataFrame,
) -> MergeResult:
    """Keep one current row per event_id across all slices of a table.

    For each non-null event_id in the table or the batch the row with the
    greatest timestamp wins (ties to the greater later columns, then to the
    row already stored), and it keeps its own slice, so a newer version may
    move an event to another slice.  Only slices that gain or lose rows are
    rewritten; rows with a null event_id stay where they are.

    Only candidate events are ranked: the batch's ids and ids stored more
    than once (found by an aggregate over the id column alone).  Every other
    stored row is already the only row of its id and stays untouched, so a
    small batch never shuffles the whole table.
    """
    finish_swaps(spark, root)
    table = read_domain_table(spark, registry, domain, root)
    cols = table.columns
    incoming = batch.where(F.col("event_id").isNotNull()).select(*cols)
    repeated = (
        table.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("event_id")
    )
    candidates = stored(incoming.select("event_id").unionByName(repeated).distinct(), "candidates")
    present = table.join(candidates, "event_id", "left_semi").select(*cols).withColumn("_stored", F.lit(1))
    rows = present.unionByName(incoming.withColumn("_stored", F.lit(0)))
    later = [c for c in cols if c not in ("event_id", "timestamp")] + ["_stored"]
    order = [F.col("timestamp").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in later]
    rank = F.row_number().over(Window.partitionBy("event_id").orderBy(*order))
    # Candidates are a small part of the table; keep them for the two passes below.
    ranked = rows.withColumn("_rank", rank).persist(StorageLevel.MEMORY_AND_DISK)
    lost = ranked.where((F.col("_stored") == 1) & (F.col("_rank") > 1)).select(*SLICE_KEY)
    gained = ranked.where((F.col("_stored") == 0) & (F.col("_rank") == 1)).select(*SLICE_KEY)
    touched = _slice_list(lost.unionByName(gained))
    if not touched:
        ranked.unpersist()
        return MergeResult(root, [])
    keys = _slices_df(spark, touched)
    winners = ranked.where(F.col("_rank") == 1).select(*cols).join(keys, on=SLICE_KEY, how="left_semi")
    # Rows of other events (null ids included: they match no candidate) stay in their slices.
    others = table.join(keys, on=SLICE_KEY, how="left_semi").join(candidates, "event_id", "left_anti")
    replace_slices(winners.select(*cols).unionByName(others.select(*cols)), root, _slices_df(spark, touched))
    ranked.unpersist()
    return MergeResult(root, touched)


def late_slices(
    events: DataFrame, registry: Registry, domain: str, last_run: datetime | str
) -> DataFrame:
    """Slices of dates before the last run's date that received rows at or after it.

    Columns: event_type, event_date, late_rows.
    """
    run = _instant(last_run)
    run_day = F.date_from_unix_date(F.floor(F.unix_seconds(run) / F.lit(86400)).cast("int"))
    typed = batch_rows(events, registry, domain)
    late = F.col("received_at") >= run
    return (
        typed.where(F.col(EVENT_DATE).isNotNull() & (F.col(EVENT_DATE) < run_day))
        .groupBy("event_type", EVENT_DATE)
        .agg(F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"))
        .where(F.col("late_rows") > 0)
    )


def reload_slices(
    spark: SparkSession,
    events: DataFrame,
    registry: Registry,
    domain: str,
    root: str,
    slices: DataFrame,
) -> list[tuple]:
    """Rebuild the given (event_type, event_date) slices from all their rows in the log."""
    keys = slices.select(
        "event_type",
        F.year(EVENT_DATE).alias("year"),
        F.month(EVENT_DATE).alias("month"),
        F.dayofmonth(EVENT_DATE).alias("day"),
    )
    touched = _slice_list(keys)
    if not touched:
        return []
    write_slices(slice_rows(_rows_of_slices(domain_rows(events, registry, domain), _slices_df(spark, touched))), root)
    return touched


# --- journal-driven resume ---------------------------------------------------------

JOURNAL_SCHEMA = (
    "journal_id bigint, request_id bigint, domain string, event_type string, slice_date date, "
    "status string, rows_written bigint, logged_at timestamp"
)


def committed_slices(journal: DataFrame) -> DataFrame:
    """(domain, event_type, slice_date) whose latest journal entry is 'committed'."""
    latest = journal.groupBy("domain", "event_type", "slice_date").agg(
        F.max_by("status", "journal_id").alias("status")
    )
    return latest.where(F.col("status") == "committed").select("domain", "event_type", "slice_date")


def resume_backfill(
    spark: SparkSession,
    events: DataFrame,
    registry: Registry,
    journal_path: str,
    roots: dict[str, str],
) -> DataFrame:
    """Redo every slice of the journal's event types that is not committed.

    Slices are the event dates of each (domain, event_type) named in the
    journal that the log has rows for; committed slices are left alone.
    Every slice is journalled as started before the write and committed with
    its row count after it.  Returns (domain, event_type, slice_date, rows)
    of the slices written.
    """
    journal = spark.read.parquet(journal_path)
    types = [(r.domain, r.event_type) for r in journal.select("domain", "event_type").distinct().collect()]
    done = committed_slices(journal)
    written = []
    for domain in sorted({d for d, _ in types}):
        event_types = sorted(t for d, t in types if d == domain)
        for t in event_types:
            registry.check(domain, t)
        typed = domain_rows(events, registry, domain, event_types)
        in_log = typed.where(F.col(EVENT_DATE).isNotNull()).select("event_type", EVENT_DATE).distinct()
        committed = done.where(F.col("domain") == domain).select("event_type", F.col("slice_date").alias(EVENT_DATE))
        todo_keys = _slice_list(slice_form(in_log.join(committed, ["event_type", EVENT_DATE], "left_anti")))
        if not todo_keys:
            continue
        _journal(spark, journal_path, domain, todo_keys, "started", None)
        write_slices(slice_rows(_rows_of_slices(typed, _slices_df(spark, todo_keys))), roots[domain])
        table = read_domain_table(spark, registry, domain, roots[domain])
        keys = _slices_df(spark, todo_keys)
        counts = (
            table.join(keys, on=SLICE_KEY, how="left_semi")
            .groupBy(*SLICE_KEY)
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        _journal(spark, journal_path, domain, todo_keys, "committed", counts)
        written.append(
            counts.select(
                F.lit(domain).alias("domain"),
                "event_type",
                F.make_date("year", "month", "day").alias("slice_date"),
                "rows",
            )
        )
    if not written:
        return spark.createDataFrame([], "domain string, event_type string, slice_date date, rows bigint")
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def _journal(
    spark: SparkSession,
    journal_path: str,
    domain: str,
    keys: Sequence[tuple],
    status: str,
    counts: DataFrame | None,
) -> None:
    """Append one journal entry per slice, numbered after the journal's last entry."""
    journal = spark.read.parquet(journal_path)
    top = journal.agg(F.max("journal_id").alias("j"), F.max("request_id").alias("r")).collect()[0]
    next_id, request_id = (top.j or 0) + 1, (top.r or 0) + 1
    entries = _slices_df(spark, keys).withColumn("domain", F.lit(domain))
    if counts is not None:
        entries = entries.join(counts, on=SLICE_KEY, how="left")
    else:
        entries = entries.withColumn("rows", F.lit(None).cast("bigint"))
    w = Window.orderBy("year", "month", "day", "event_type")
    out = entries.select(
        (F.lit(next_id) + F.row_number().over(w) - 1).cast("bigint").alias("journal_id"),
        F.lit(request_id).cast("bigint").alias("request_id"),
        "domain",
        "event_type",
        F.make_date("year", "month", "day").alias("slice_date"),
        F.lit(status).alias("status"),
        F.when(F.lit(status) == "committed", F.coalesce(F.col("rows"), F.lit(0))).cast("bigint").alias("rows_written"),
        F.current_timestamp().alias("logged_at"),
    )
    out.write.mode("append").options(**NO_MARKERS).parquet(journal_path)
