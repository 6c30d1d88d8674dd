"""Synthetic event logs in which every account has a coherent history.

An account opens, changes its status a few times and may close; payments only
move money between accounts open at the time.  Each event follows from the ones
before it, yet no event waits for another: a row's account, step, time, status
and partners are all worked out from its row number and seeded draws, so the log
is one pass over a range of numbers, whatever its size.

* Accounts come in groups of five that live for 3 to 7 events.  The first two of
  each group never close.
* Accounts open evenly over the log's days, so the number opened by any moment is
  known without looking.  Later steps follow at least ``LEAST_GAP`` apart.
* A payment picks from the accounts that can't have closed yet: those that never
  do, and those opened within ``LEAST_GAP``.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.synthetic import MAX_CENTS, draw, json_line, reason, uuid4_text
from eventlake.registry import Registry
from eventlake.sources.sinks import utc_text

LIVES = (3, 4, 5, 6, 7)  # events of each account of a group
LASTING = 2  # accounts of a group that never close
STEPS = [(account, step) for account, life in enumerate(LIVES) for step in range(life)]
STATUSES = ("PENDING", "OPEN", "SUSPENDED")
DAY = 86_400
LEAST_GAP = DAY // 4
STEP_SECONDS = 6 * DAY
MOST_ACCOUNTS = 2**31 - 1
USED_TYPES = {
    "account": ("account-open", "status-change", "account-close"),
    "transaction": ("payment-to", "payment-from"),
}


def _at(values: list[int], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (place + 1).cast("int"))


def _whole(expression: str) -> Column:
    """Integer arithmetic, with ``div`` for division."""
    return F.expr(expression).cast("bigint")


def _account_events(rows: DataFrame, seed: int, accounts: int, span: int) -> DataFrame:
    """Account, step, seconds since the start, type and statuses of the rows that are account events."""
    place = F.col("nth") % len(STEPS)
    member, step = _at([a for a, _ in STEPS], place), _at([s for _, s in STEPS], place)
    rows = rows.withColumn("member", member).withColumn("step", step)
    rows = rows.withColumn("id", _whole(f"(nth div {len(STEPS)}) * {len(LIVES)} + member + 1"))
    later = F.col("step") * STEP_SECONDS + F.pmod(draw(seed, "delay"), F.lit(STEP_SECONDS - LEAST_GAP))
    rows = rows.withColumn("seconds", _whole(f"(id - 1) * {span} div {accounts}") + F.when(F.col("step") > 0, later).otherwise(0))

    # Each change moves on by one or two statuses of three, as the account's drawn bits say.
    turns = draw(seed, "changes", "id")

    def after(step: str) -> Column:
        moved = F.expr(step) + F.bit_count(turns.bitwiseAND(F.expr(f"shiftleft(1L, cast({step} as int)) - 1")))
        return F.element_at(F.array(*[F.lit(s) for s in STATUSES]), (moved % len(STATUSES) + 1).cast("int"))

    closes = (F.col("member") >= LASTING) & (F.col("step") == _at([n - 1 for n in LIVES], F.col("member")))
    event_type = F.when(F.col("step") == 0, "account-open").when(closes, "account-close").otherwise("status-change")
    return rows.select(
        "row_id", F.lit("account").alias("domain"), event_type.alias("event_type"), "seconds", "id",
        F.when(F.col("step") > 0, after("greatest(step - 1, 0)")).alias("old_status"),
        F.when(closes, "CLOSED").otherwise(after("step")).alias("new_status"),
    )


def _payments(rows: DataFrame, seed: int, accounts: int, span: int) -> DataFrame:
    """Seconds since the start, type and both accounts of the rows that are payments."""
    first = span // accounts + 1  # two accounts are open by then
    rows = rows.withColumn("seconds", F.lit(first) + F.pmod(draw(seed, "moment"), F.lit(span - first + 1)))
    # Accounts opened before the payment, and those among them that LEAST_GAP may already have seen close.
    rows = rows.withColumn("opened", _whole(f"least({accounts}, (seconds * {accounts} + {span - 1}) div {span})"))
    rows = rows.withColumn("older", _whole(f"least({accounts}, (greatest(0, seconds - {LEAST_GAP}) * {accounts} + {span - 1}) div {span})"))
    rows = rows.withColumn("lasting", _whole(f"(older div {len(LIVES)}) * {LASTING} + least(older % {len(LIVES)}, {LASTING})"))
    rows = rows.withColumn("choice", F.col("lasting") + F.col("opened") - F.col("older"))
    one = F.pmod(draw(seed, "to"), F.col("choice"))
    other = (one + 1 + F.pmod(draw(seed, "from"), F.col("choice") - 1)) % F.col("choice")
    rows = rows.withColumn("one", one).withColumn("other", other)

    def account(pick: str) -> Column:
        lasting = _whole(f"({pick} div {LASTING}) * {len(LIVES)} + {pick} % {LASTING} + 1")
        return F.when(F.col(pick) < F.col("lasting"), lasting).otherwise(F.col("older") + F.col(pick) - F.col("lasting") + 1)

    kind = F.when(draw(seed, "type") % 2 == 0, "payment-to").otherwise("payment-from")
    rows = rows.select("row_id", F.lit("transaction").alias("domain"), kind.alias("event_type"), "seconds",
                       account("one").alias("to"), account("other").alias("from"))
    return rows.withColumn("id", F.when(F.col("event_type") == "payment-to", F.col("to")).otherwise(F.col("from")))


def history_lines(spark: SparkSession, registry: Registry, seed: int, n: int, start: date, days: int = 90) -> DataFrame:
    """n events as JSON Lines text (``value``), half of them payments, in no particular order.

    Accounts open within ``days`` of midnight of ``start`` and payments fall in
    that time; the last accounts' changes follow up to six weeks later.  The
    rows depend on seed, start, days and n alone.  Fewer than eight events make
    a single account and no payments.
    """
    for domain, types in USED_TYPES.items():
        for event_type in types:
            registry.check(domain, event_type)
    paid = n // 2 if n >= 8 else 0
    events = n - paid
    accounts = (events // len(STEPS)) * len(LIVES) + (STEPS[events % len(STEPS) - 1][0] + 1 if events % len(STEPS) else 0)
    if accounts > MOST_ACCOUNTS:
        raise ValueError(f"{n} events need more accounts than there are account ids")
    span = days * DAY
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    nth = _whole("row_id div 2") if paid else F.col("row_id")
    is_payment = (F.col("row_id") % 2 == 1) if paid else F.lit(False)
    rows = rows.withColumn("nth", nth)
    made = _account_events(rows.where(~is_payment), seed, max(accounts, 1), span)
    if paid:
        made = made.unionByName(_payments(rows.where(is_payment), seed, accounts, span), allowMissingColumns=True)
    midnight = int(datetime(start.year, start.month, start.day, tzinfo=timezone.utc).timestamp())
    made = made.withColumn("event_id", uuid4_text(seed)).withColumn("timestamp", utc_text(F.timestamp_seconds(F.lit(midnight) + F.col("seconds"))))
    account_id = F.col("id").cast("int")
    payloads = {
        "account": {"id": account_id, "old_status": F.col("old_status"), "new_status": F.col("new_status"), "reason": reason(seed)},
        "transaction": {"id": account_id, "amount": (F.pmod(draw(seed, "amount"), F.lit(MAX_CENTS + 1)) / 100.0).cast("double")},
    }
    if paid:
        payloads["transaction"] |= {"to": F.col("to"), "from": F.col("from")}
    return made.select("row_id", json_line(registry, payloads).alias("value"))
