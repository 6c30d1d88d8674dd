"""Seeded synthetic event logs, generated on the executors.

Every value is a function of (seed, row number, tag) only: ``draw(tag)`` is
the first 15 hex digits of ``md5("seed:row:tag")`` read as a non-negative
integer.  Nothing depends on how rows are split into tasks, so a log of any
size is reproducible, and the same numbers can be computed in SQL elsewhere.

Envelopes, payloads and the status rules are column expressions over
``spark.range``; the only shuffle is the timeline's running sum of gaps,
done in two levels (within fixed-size blocks of rows, plus a small running
sum over block totals) so no task ever holds more than one block.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.registry import Registry
from eventlake.sources.sinks import utc_text
from eventlake.sources.storage import NO_MARKERS

# Statuses an account can hold.
STATUSES = ("OPEN", "CLOSED", "PENDING", "SUSPENDED")
# Invented syllables; reasons are sentences of two-syllable invented words.
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vel", "dor", "an", "is", "ber", "qua", "no", "zi", "pel", "ot")
# Largest generated account or payment id, and largest amount in cents.
MAX_ID = 999_999
MAX_CENTS = 99_900
# Rows per block of the timeline's two-level running sum.
TIMELINE_BLOCK = 1 << 20


def draw(seed: int, tag: str, row: Column | str = "row_id") -> Column:
    """Non-negative 60-bit integer drawn from (seed, row, tag)."""
    r = F.col(row) if isinstance(row, str) else row
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), r.cast("string"), F.lit(tag)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _pick(options: Column, seed: int, tag: str) -> Column:
    return F.element_at(options, (F.pmod(draw(seed, tag), F.size(options)) + 1).cast("int"))


def uuid4_text(seed: int, tag: str = "uuid") -> Column:
    """A lower-case UUID version 4 text drawn from (seed, row)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("row_id").cast("string"), F.lit(tag)))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def _kinds(registry: Registry) -> tuple[list[str], Column]:
    domains = sorted(registry.domains)
    types = F.create_map(
        *[x for d in domains for x in (F.lit(d), F.array(*[F.lit(t) for t in sorted(registry.domains[d].event_types)]))]
    )
    return domains, types


def envelopes(spark: SparkSession, registry: Registry, seed: int, n: int, first_row: int = 0) -> DataFrame:
    """Rows first_row .. first_row+n-1: (row_id, event_id, domain, event_type).

    The domain is drawn uniformly from the registry's domains, then the type
    uniformly from that domain's types.
    """
    domains, types = _kinds(registry)
    domain = _pick(F.array(*[F.lit(d) for d in domains]), seed, "domain")
    rows = spark.range(first_row, first_row + n).withColumnRenamed("id", "row_id")
    rows = rows.select("row_id", uuid4_text(seed).alias("event_id"), domain.alias("domain"))
    return rows.withColumn("event_type", _pick(F.element_at(types, F.col("domain")), seed, "type"))


def gaps(seed: int, low: int = 1, high: int = 120) -> Column:
    """Whole seconds between an event and the one before it; null for row 0."""
    return F.when(F.col("row_id") > 0, (F.lit(low) + F.pmod(draw(seed, "gap"), F.lit(high - low + 1))).cast("int"))


def timeline(
    rows: DataFrame,
    seed: int,
    start: datetime,
    first_row: int = 0,
    first_follows: bool = False,
    low: int = 1,
    high: int = 120,
    block: int = TIMELINE_BLOCK,
) -> DataFrame:
    """Adds gap_seconds and timestamp text: ``start`` plus the running sum of gaps.

    With ``first_follows`` false the first row falls at ``start`` itself (a
    new log); with it true the first row follows ``start`` by its own gap (a
    batch appended after a row at ``start``).  Block totals are a small table
    (rows / block entries), so their running sum runs in one task and is
    broadcast back.
    """
    g = rows.withColumn("gap_seconds", gaps(seed, low, high))
    counted = F.coalesce(F.col("gap_seconds"), F.lit(0))
    step = counted if first_follows else F.when(F.col("row_id") == F.lit(first_row), 0).otherwise(counted)
    g = g.withColumn("_step", step.cast("long")).withColumn("_block", F.floor((F.col("row_id") - first_row) / block))
    running = Window.partitionBy("_block").orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    within = g.withColumn("_within", F.sum("_step").over(running))
    totals = g.groupBy("_block").agg(F.sum("_step").alias("_total"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    start_s = int(start.replace(tzinfo=start.tzinfo or timezone.utc).timestamp())
    out = within.join(F.broadcast(offsets), "_block")
    seconds = F.lit(start_s) + F.col("_offset") + F.col("_within")
    return out.withColumn("timestamp", utc_text(F.timestamp_seconds(seconds))).drop("_step", "_block", "_within", "_offset")


def reason(seed: int) -> Column:
    """A sentence of 3 to 8 invented words, capitalised, ending with a full stop."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("row_id").cast("string"), F.lit("reason")))
    syl = F.array(*[F.lit(s) for s in SYLLABLES])

    count = F.lit(3) + F.conv(F.substring(h, 1, 1), 16, 10).cast("int") % 6
    words = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda j: F.concat(
            F.element_at(syl, F.lit(1) + F.conv(F.substring(h, (j * 2 + 2).cast("int"), 1), 16, 10).cast("int")),
            F.element_at(syl, F.lit(1) + F.conv(F.substring(h, (j * 2 + 3).cast("int"), 1), 16, 10).cast("int")),
        ),
    )
    text = F.array_join(words, " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 20), F.lit("."))


def account_payload(seed: int) -> list[Column]:
    """data_id, data_old_status, data_new_status, data_reason of an account event."""
    statuses = F.array(*[F.lit(s) for s in STATUSES])
    old = F.element_at(statuses, (F.pmod(draw(seed, "old"), F.lit(len(STATUSES))) + 1).cast("int"))
    others = F.array_remove(statuses, old)
    new_change = F.element_at(others, (F.pmod(draw(seed, "new"), F.lit(len(STATUSES) - 1)) + 1).cast("int"))
    typ = F.col("event_type")
    return [
        (F.lit(1) + F.pmod(draw(seed, "id"), F.lit(MAX_ID))).cast("int").alias("data_id"),
        F.when(typ == "status-change", old).alias("data_old_status"),
        F.when(typ == "account-open", "PENDING").when(typ == "account-close", "CLOSED").otherwise(new_change).alias(
            "data_new_status"
        ),
        reason(seed).alias("data_reason"),
    ]


def transaction_payload(seed: int) -> list[Column]:
    """data_id, data_to, data_from and data_amount of a payment event."""
    def ident(tag: str) -> Column:
        return (F.lit(1) + F.pmod(draw(seed, tag), F.lit(MAX_ID))).cast("bigint")

    cents = F.pmod(draw(seed, "amount"), F.lit(MAX_CENTS + 1))
    return [
        ident("id").alias("data_id"),
        ident("to").alias("data_to"),
        ident("from").alias("data_from"),
        (cents / F.lit(100.0)).cast("double").alias("data_amount"),
    ]


def account_payloads(spark: SparkSession, registry: Registry, seed: int, n: int) -> DataFrame:
    env = envelopes(spark, registry, seed, n).where(F.col("domain") == "account")
    return env.select("row_id", "event_type", *account_payload(seed))


def transaction_payloads(spark: SparkSession, registry: Registry, seed: int, n: int) -> DataFrame:
    env = envelopes(spark, registry, seed, n).where(F.col("domain") == "transaction")
    return env.select("row_id", "event_type", *transaction_payload(seed))


# Payload fields each generator draws, in the order of its columns.
ACCOUNT_FIELDS = ("id", "old_status", "new_status", "reason")
TRANSACTION_FIELDS = ("id", "to", "from", "amount")


def payload_columns(domain: str, seed: int) -> dict[str, Column]:
    """Generated value of each payload field a domain's generator knows."""
    if domain == "account":
        return dict(zip(ACCOUNT_FIELDS, account_payload(seed)))
    if domain == "transaction":
        return dict(zip(TRANSACTION_FIELDS, transaction_payload(seed)))
    return {}


def json_line(registry: Registry, payloads: dict[str, dict[str, Column]]) -> Column:
    """A row's envelope and its domain's payload as one JSON object; absent payload fields are null."""
    line = None
    for name in sorted(registry.domains):
        known = payloads.get(name, {})
        data = F.struct(*[known.get(f, F.lit(None).cast("string")).alias(f) for f in registry.domains[name].payload_fields])
        text = F.to_json(
            F.struct(
                F.col("event_id").alias("event_id"),
                F.col("timestamp").alias("timestamp"),
                F.col("domain").alias("domain"),
                F.col("event_type").alias("event_type"),
                data.alias("data"),
            ),
            {"ignoreNullFields": "false"},
        )
        line = F.when(F.col("domain") == name, text) if line is None else line.when(F.col("domain") == name, text)
    return line


def event_lines(
    spark: SparkSession,
    registry: Registry,
    seed: int,
    n: int,
    start: date | datetime,
    first_row: int = 0,
    last_time: datetime | None = None,
) -> DataFrame:
    """Generated events as JSON Lines text (``value``), with row_id.

    Each domain writes its own payload fields, as the registry lists them,
    keeping null keys; fields no generator knows are written as null.  Rows
    from ``first_row`` = 0 start at midnight of ``start``; a later batch
    passes ``last_time``, the time of the row before its first.
    """
    env = envelopes(spark, registry, seed, n, first_row)
    if first_row == 0:
        t0 = datetime(start.year, start.month, start.day, tzinfo=timezone.utc)
        timed = timeline(env, seed, t0, first_row)
    else:
        if last_time is None:
            raise ValueError("a batch after row 0 needs the time of the row before it")
        timed = timeline(env, seed, last_time, first_row, first_follows=True)
    line = json_line(registry, {name: payload_columns(name, seed) for name in registry.domains})
    return timed.select("row_id", line.alias("value"))


def write_event_log(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write generated lines as JSON Lines text files; ``append`` adds files and keeps the rest."""
    lines.select("value").write.mode(mode).options(**NO_MARKERS).text(path)


def generated_schema() -> str:
    """Declared schema for reading a generated log back with typed payloads."""
    return (
        "event_id string, timestamp string, domain string, event_type string, "
        "data struct<id: bigint, old_status: string, new_status: string, reason: string, "
        "`to`: bigint, `from`: bigint, amount: double>"
    )
