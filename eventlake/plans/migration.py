"""Moving older output into the domain tables.

An earlier loader kept both domains in one tree, ``<root>/yyyy/MM/dd/<event
type>/*.parquet``, with a slice's date only in its folder names.  Spark finds no
partition columns there, and the two domains type the same column differently,
so each domain's folders are read with its own schema and the date is taken
from each file's path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.loads import read_domain_table
from eventlake.registry import Registry
from eventlake.sources.storage import write_slices

# Date folders, event type folder and file name at the end of a data file's path.
SLICE_FILE = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)/[^/]+$"


def migrate_date_tree(spark: SparkSession, registry: Registry, tree: str, roots: Mapping[str, str]) -> None:
    """Copy every slice of a date tree into the table of its domain, rows and repeats as they are.

    The tree isn't changed, and running the job again gives the same tables.  A
    data file outside a date folder, or under an event type that isn't
    registered, raises an error before anything is written.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(tree)
    event_type = F.regexp_extract("path", SLICE_FILE, 4)
    types = {r[0] for r in files.select(event_type).distinct().collect()}
    unknown = types - {t for _, t in registry.pairs()}
    if unknown:
        raise ValueError(f"folders of no registered event type: {sorted(unknown)[:5]}")
    for name, domain in registry.domains.items():
        folders = [f"{tree.rstrip('/')}/*/*/*/{t}" for t in domain.event_types if t in types]
        if not folders:
            continue
        rows = spark.read.schema(domain.flat_schema()).option("recursiveFileLookup", "true").parquet(*folders)
        parts = [F.regexp_extract("_metadata.file_path", SLICE_FILE, i + 1).cast("int").alias(c) for i, c in enumerate(("year", "month", "day"))]
        write_slices(rows.select("*", *parts), roots[name])


def all_domains(spark: SparkSession, registry: Registry, roots: Mapping[str, str]) -> DataFrame:
    """The tables of all domains as one: ids as text, and null where a domain lacks a column."""
    out = None
    for name in registry.domains:
        table = read_domain_table(spark, registry, name, roots[name])
        table = table.withColumn("data_id", F.col("data_id").cast("string"))
        out = table if out is None else out.unionByName(table, allowMissingColumns=True)
    dates = ["year", "month", "day"]
    return out.select(*[c for c in out.columns if c not in dates], *dates)
