"""Row filters, struct flattening and schema conformance.

All three are single projections or predicates, so Catalyst merges them with
their neighbours, pushes equality filters into the scan and prunes unused
nested fields from the read schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from eventlake.functions.parsing import amount_of, bigint_of, event_date, instant, int_of


def filter_event_type(df: DataFrame, domain: str | None = None, event_type: str | None = None) -> DataFrame:
    """Keep rows whose domain and event type equal the given values exactly.

    Case, spaces and underscores count and null matches nothing.  Each given
    argument filters on its own; with neither, every row is kept.
    """
    cond = F.lit(True)
    if domain is not None:
        cond = cond & (F.col("domain") == F.lit(domain))
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    return df.where(cond)


def filter_event_date(df: DataFrame, day: str | date, timestamp_col: str = "timestamp") -> DataFrame:
    """Keep rows whose time text starts with the given calendar date.

    The date is read from the text before any zone conversion, so an event
    written with an offset stays on the day its text names.  The prefix test
    lets the scan skip row groups; the date test is exact.
    """
    target = date.fromisoformat(str(day))
    time = F.col(timestamp_col)
    return df.where(time.startswith(target.isoformat()) & (event_date(time) == F.lit(target)))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by its fields, recursively, as ``parent_child``.

    Column order follows a level-by-level expansion: plain columns keep their
    place ahead of the fields of expanded structs, which come shallowest
    first and in schema order within a depth.  Arrays and maps pass through
    unexpanded.  A null struct gives nulls in every column below it.  Field
    names with dots are fine; two outputs with one name raise an error.
    The whole expansion is one ``select``.
    """
    current: list[tuple[str, Column, DataType]] = [
        (f.name, F.col(_quote(f.name)), f.dataType) for f in df.schema.fields
    ]
    while any(isinstance(t, StructType) for _, _, t in current):
        plain = [c for c in current if not isinstance(c[2], StructType)]
        nested = [
            (f"{name}{sep}{child.name}", expr.getField(child.name), child.dataType)
            for name, expr, t in current
            if isinstance(t, StructType)
            for child in t.fields
        ]
        current = plain + nested
    seen: set[str] = set()
    for name, _, _ in current:
        if name in seen:
            raise ValueError(f"flattening gives two columns named {name!r}")
        seen.add(name)
    return df.select(*[expr.alias(name) for name, expr, _ in current])


def typed_value(value: Column, source: DataType, target: DataType) -> Column:
    """Convert one column to the target type, with null for any value that does not fit.

    Text follows the loader's reading rules: instants from ISO text, integers
    from integer text only, decimals from exact decimal text.  Other
    conversions use Spark's ``try_cast``.
    """
    if source == target:
        return value
    if isinstance(source, StringType):
        if isinstance(target, TimestampType):
            return instant(value)
        if isinstance(target, IntegerType):
            return int_of(value)
        if isinstance(target, LongType):
            return bigint_of(value)
        if isinstance(target, DecimalType):
            return amount_of(value, target)
    return value.try_cast(target)


def conform_schema(
    df: DataFrame, schema: StructType, on_missing: str = "error", keep: Sequence[str] = ()
) -> DataFrame:
    """Cast to a target flat schema and return just its columns, in its order.

    Failed casts give null and never fail the job.  A target column missing
    from the input raises, unless ``on_missing="null"`` asks for a null column.
    ``keep`` names input columns carried through unchanged after the schema's.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing and on_missing == "error":
        raise ValueError(f"columns missing from the input: {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(typed_value(F.col(_quote(f.name)), present[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *[F.col(_quote(k)) for k in keep])
