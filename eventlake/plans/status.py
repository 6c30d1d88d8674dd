"""Which status every account held when, and what that says about payments.

The history is worked out in two steps, so that no task orders all events of a
busy account: runs of equal statuses are found within each hour of an account,
and a table with one row per account and hour then tells which runs continue
the hour before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.parsing import int_of
from eventlake.operators.asof import STRETCH_SECONDS, asof_join, stretch_of


def account_status_history(accounts: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Periods in which each account held one status: account_id, status, valid_from, valid_to, events.

    ``accounts`` is the current account table.  Each row sets its account's
    status from its timestamp on; rows without an id, timestamp or new status
    don't count, and of several rows at one instant only the one with the
    greatest event_id (then status) does.  Successive rows with the same status
    make one period, and events counts them.  An account's last period has no
    end.
    """
    rows = accounts.where(F.col("data_new_status").isNotNull() & F.col("timestamp").isNotNull() & F.col("data_id").isNotNull())
    rows = rows.select(
        F.col("data_id").alias("account_id"), stretch_of(F.col("timestamp"), stretch_seconds).alias("stretch"),
        F.col("timestamp").alias("at"), "event_id", F.col("data_new_status").alias("status"),
    )
    in_stretch = Window.partitionBy("account_id", "stretch").orderBy(
        "at", F.col("event_id").desc_nulls_last(), F.col("status").desc()
    )
    counted = rows.withColumn("before", F.lag("at").over(in_stretch)).where(F.col("before").isNull() | (F.col("before") != F.col("at")))
    changed = F.coalesce(F.col("status") != F.lag("status").over(in_stretch), F.lit(False))
    numbered = counted.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_stretch))
    runs = numbered.groupBy("account_id", "stretch", "run").agg(
        F.first("status").alias("status"), F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("events")
    )

    # One row per account and hour: how the hour begins and ends, and whether its first run goes on from the hour before.
    ends = runs.groupBy("account_id", "stretch").agg(
        F.max("run").alias("last_run"),
        F.max_by("status", "run").alias("closing"),
        *[F.max(F.when(F.col("run") == 0, F.col(c))).alias(f"first_{c}") for c in ("status", "valid_from", "events")],
        F.max(F.when(F.col("run") == 1, F.col("valid_from"))).alias("second_valid_from"),
    )
    by_time = Window.partitionBy("account_id").orderBy("stretch")
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    ends = ends.withColumn("goes_on", F.coalesce(F.lag("closing").over(by_time) == F.col("first_status"), F.lit(False)))
    # The first new period of the hour, if it has one, and the events that earlier periods have gained so far.
    begins = F.when(~F.col("goes_on"), F.col("first_valid_from")).otherwise(F.col("second_valid_from"))
    gained = F.sum(F.when(F.col("goes_on"), F.col("first_events")).otherwise(0)).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    ends = ends.withColumn("begins", begins).withColumn("gained", gained)
    gained_by_end = F.coalesce(
        F.first(F.when(F.col("begins").isNotNull(), F.col("gained")), ignorenulls=True).over(later),
        F.last("gained").over(later), F.col("gained"),
    )
    ends = ends.select(
        "account_id", "stretch", "last_run", "goes_on",
        F.first("begins", ignorenulls=True).over(later).alias("next_begins"), (gained_by_end - F.col("gained")).alias("more_events"),
    )

    is_last = F.col("run") == F.col("last_run")
    next_run = F.lead("valid_from").over(Window.partitionBy("account_id", "stretch").orderBy("run"))
    periods = runs.withColumn("next_run", next_run).join(ends, ["account_id", "stretch"])
    return periods.where((F.col("run") > 0) | ~F.col("goes_on")).select(
        "account_id", "status", "valid_from",
        F.when(is_last, F.col("next_begins")).otherwise(F.col("next_run")).alias("valid_to"),
        (F.col("events") + F.when(is_last, F.col("more_events")).otherwise(0)).alias("events"),
    )


def payment_account_status(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Payments with from_status and to_status: what their accounts' statuses were at payment time.

    ``history`` has the periods of :func:`account_status_history`.  Account
    texts are read as account ids are.  A status is null when the text is no
    such id, the payment has no timestamp or the account no period by then.
    """
    values = history.select(F.col("account_id").alias("key"), F.col("valid_from").alias("since"), F.col("status").alias("value"))
    with_payer = asof_join(payments, values, int_of("data_from"), F.col("timestamp"), "from_status")
    return asof_join(with_payer, values, int_of("data_to"), F.col("timestamp"), "to_status")
