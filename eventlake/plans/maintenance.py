"""Upkeep of the stored domain tables: compacting slices and deleting accounts.

Both jobs replace only the slices they change, through
:func:`eventlake.sources.storage.replace_slices`: a job that stops part-way
loses and repeats no row, and the next writer completes what it staged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.parsing import int_of, utc_literal
from eventlake.plans.loads import read_domain_table
from eventlake.registry import Registry
from eventlake.sources.storage import FILE_NUMBER, SLICE_COLUMNS, data_files, finish_swaps, path_exists, replace_slices, stored

SLICE_KEY = list(SLICE_COLUMNS)
TARGET_BYTES = 128 << 20


def slice_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files and bytes of every slice of a table: year, month, day, event_type, files, bytes."""
    return data_files(spark, root).groupBy(*SLICE_KEY).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def compact_slices(spark: SparkSession, registry: Registry, domain: str, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite slices whose rows fit into fewer files of about ``target_bytes``; other slices keep their files.

    Rows are dealt to the new files by their place in the old ones, so repeated
    rows and uneven values make no file larger than the others.  Rewritten rows
    may take less room than before and fit into fewer files still; such slices
    are taken again, so a second run finds nothing to do.  Returns the slices
    that were rewritten, with the number of files each had.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    finish_swaps(spark, root)
    columns = read_domain_table(spark, registry, domain, root).columns
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)).cast("bigint")
    rewritten = None
    while path_exists(spark, root):
        plan = slice_files(spark, root).withColumn("needed", needed).where(F.col("files") > F.col("needed"))
        # One row per slice, so the running sum is over the calendar's days, not over the data.
        plan = stored(plan.withColumn("last_file", F.sum("needed").over(Window.orderBy(*SLICE_KEY))), "compaction")
        if plan.isEmpty():
            break
        rewritten = plan if rewritten is None else rewritten
        # Rows of a file are dealt in turn; files begin at different places, or many short ones would fill only the first.
        place = F.col("_metadata.row_index") + F.pmod(F.xxhash64("_metadata.file_path"), F.lit(1 << 20))
        placed = read_domain_table(spark, registry, domain, root).select("*", place.alias("place")).join(plan, SLICE_KEY)
        file_number = F.col("last_file") - 1 - F.pmod("place", "needed")
        replace_slices(placed.select(*columns, file_number.cast("int").alias(FILE_NUMBER)), root, plan)
    if rewritten is None:
        return spark.createDataFrame([], "year int, month int, day int, event_type string, files_before bigint")
    return rewritten.select(*SLICE_KEY, F.col("files").alias("files_before"))


def purge_closed_accounts(
    spark: SparkSession, registry: Registry, account_root: str, payment_root: str, cutoff: datetime | str
) -> DataFrame:
    """Delete the stored events of accounts closed before ``cutoff`` from both domain tables.

    An account is closed when a closing is among its latest stored events.  Its
    account events go, and the payments whose own id it is; payments that only
    name it as payer or receiver stay, as do rows without an id.  Slices left
    without rows are removed.  Returns each slice that lost rows: domain,
    event_type, year, month, day, deleted_rows and kept_rows.

    Payments go first: until they have, the account table still tells which
    accounts are closed, so a job that stopped half way is completed by running
    it again.  A further run deletes nothing.
    """
    for root in (account_root, payment_root):
        finish_swaps(spark, root)
    accounts = read_domain_table(spark, registry, "account", account_root)
    latest = accounts.where(F.col("data_id").isNotNull()).groupBy(F.col("data_id").alias("account_id")).agg(
        F.max(F.struct("timestamp", (F.col("event_type") == "account-close").alias("closing"))).alias("latest")
    )
    closed = latest.where((F.col("latest.timestamp") < utc_literal(cutoff)) & F.col("latest.closing"))
    closed = stored(closed.select("account_id"), "closed-accounts")

    reports = []
    for domain, root, account in (("transaction", payment_root, int_of("data_id")), ("account", account_root, F.col("data_id"))):
        table = read_domain_table(spark, registry, domain, root)
        columns = table.columns
        rows = table.withColumn("account_id", account)
        per_slice = rows.join(closed.withColumn("gone", F.lit(1)), "account_id", "left").groupBy(*SLICE_KEY).agg(
            F.count("gone").alias("deleted_rows"), (F.count(F.lit(1)) - F.count("gone")).alias("kept_rows")
        )
        touched = stored(per_slice.where(F.col("deleted_rows") > 0), f"purged-{domain}")
        if not touched.isEmpty():
            kept = rows.join(touched, SLICE_KEY, "left_semi").join(closed, "account_id", "left_anti")
            replace_slices(kept.select(*columns), root, touched)
        reports.append(touched.select(F.lit(domain).alias("domain"), "event_type", "year", "month", "day", "deleted_rows", "kept_rows"))
    return reports[0].unionByName(reports[1])
