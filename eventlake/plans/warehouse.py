"""Publishing domain tables to the catalog.

Each domain root becomes an external Parquet table partitioned by year,
month, day and event type, so it can be queried by name.  The files stay
where the loaders wrote them; dropping such a table never deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.sources.storage import SLICE_COLUMNS


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(
    spark: SparkSession, database: str, name: str, root: str, flat: StructType
) -> str:
    """Register ``root`` as an external partitioned Parquet table and discover its partitions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    full = f"{_quote(database)}.{_quote(name)}"
    data = [f for f in flat.fields if f.name not in SLICE_COLUMNS]
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in data)
    parts = ", ".join(f"{_quote(c)} {'string' if c == 'event_type' else 'int'}" for c in SLICE_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full} ({cols}, {parts}) USING parquet "
        f"PARTITIONED BY ({', '.join(_quote(c) for c in SLICE_COLUMNS)}) LOCATION '{root}'"
    )
    refresh_partitions(spark, full)
    return full


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Discover slices added under the table's root since it was registered."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")


def slice_counts_by_name(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, event_type, year, month, day, rows) as queries by table name see them."""
    out = None
    for name, full in tables.items():
        part = spark.sql(
            f"SELECT '{name}' AS table_name, event_type, year, month, day, count(*) AS rows "
            f"FROM {full} GROUP BY event_type, year, month, day"
        )
        out = part if out is None else out.unionByName(part)
    return out
