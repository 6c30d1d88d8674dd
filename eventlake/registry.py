"""Registry of event domains: their event types, payload fields and schemas.

A domain (``account``, ``transaction``) owns a set of event types and one
payload layout.  From the registry we derive both the raw read schema, in
which every payload leaf is text, and the flat typed schema each domain's
table is written with.  Adding a domain means adding registry rows, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Envelope columns that start every flat table, in order.
ENVELOPE = ("event_id", "timestamp", "domain", "event_type")

# Typed payload columns: a (domain, field) entry wins over a field-only entry;
# fields listed nowhere are kept as text.
PAYLOAD_TYPES: dict[tuple[str | None, str], DataType] = {
    ("account", "id"): IntegerType(),
    ("transaction", "id"): StringType(),
    (None, "to"): StringType(),
    (None, "from"): StringType(),
    (None, "amount"): DecimalType(10, 2),
    (None, "old_status"): StringType(),
    (None, "new_status"): StringType(),
    (None, "reason"): StringType(),
}

# The five event types the loaders know when no registry table is given:
# (event_type, domain, payload fields).
DEFAULT_KINDS = (
    ("account-open", "account", ("id", "old_status", "new_status", "reason")),
    ("account-close", "account", ("id", "old_status", "new_status", "reason")),
    ("status-change", "account", ("id", "old_status", "new_status", "reason")),
    ("payment-to", "transaction", ("id", "to", "from", "amount")),
    ("payment-from", "transaction", ("id", "to", "from", "amount")),
)


# Raw payload as delivered: every leaf is text, plus optional nested context.
RAW_META = StructType(
    [
        StructField("channel", StringType()),
        StructField("geo", StructType([StructField("country", StringType()), StructField("region", StringType())])),
    ]
)


def payload_type(domain: str, field_name: str) -> DataType:
    return PAYLOAD_TYPES.get((domain, field_name)) or PAYLOAD_TYPES.get((None, field_name)) or StringType()


@dataclass(frozen=True)
class Domain:
    name: str
    event_types: tuple[str, ...]
    payload_fields: tuple[str, ...]

    def flat_schema(self) -> StructType:
        """Flat typed schema: envelope, then ``data_<field>`` per payload field."""
        fields = [
            StructField("event_id", StringType()),
            StructField("timestamp", TimestampType()),
            StructField("domain", StringType()),
            StructField("event_type", StringType()),
        ]
        fields += [StructField(f"data_{f}", payload_type(self.name, f)) for f in self.payload_fields]
        return StructType(fields)


@dataclass(frozen=True)
class Registry:
    domains: dict[str, Domain] = field(default_factory=dict)

    @classmethod
    def from_kinds(cls, kinds) -> "Registry":
        """Build from (event_type, domain, payload_fields) triples.

        Types of one domain share one table, so they must list the same fields.
        """
        by_domain: dict[str, list] = {}
        for event_type, domain, fields in kinds:
            by_domain.setdefault(domain, []).append((event_type, tuple(fields)))
        domains = {}
        for name, entries in sorted(by_domain.items()):  # the table has no order of its own
            layouts = {f for _, f in entries}
            if len(layouts) != 1:
                raise ValueError(f"event types of domain {name!r} list different payload fields: {sorted(layouts)}")
            domains[name] = Domain(name, tuple(t for t, _ in entries), layouts.pop())
        return cls(domains)

    @classmethod
    def default(cls) -> "Registry":
        return cls.from_kinds(DEFAULT_KINDS)

    @classmethod
    def from_table(cls, kinds: DataFrame) -> "Registry":
        """Read a registry table (event_type, domain, payload_fields).

        The table is configuration: one row per registered event type.
        """
        rows = kinds.select("event_type", "domain", "payload_fields").collect()
        return cls.from_kinds((r.event_type, r.domain, r.payload_fields) for r in rows)

    def domain(self, name: str) -> Domain:
        if name not in self.domains:
            raise ValueError(f"unknown domain {name!r}; registered: {sorted(self.domains)}")
        return self.domains[name]

    def pairs(self) -> list[tuple[str, str]]:
        """All registered (domain, event_type) pairs."""
        return [(d.name, t) for d in self.domains.values() for t in d.event_types]

    def check(self, domain: str, event_type: str | None = None) -> Domain:
        """Validate a domain and optional event type, returning the domain."""
        d = self.domain(domain)
        if event_type is not None and event_type not in d.event_types:
            raise ValueError(f"event type {event_type!r} is not registered for domain {domain!r}")
        return d

    def pairs_frame(self, spark: SparkSession) -> DataFrame:
        """Registered pairs as a small DataFrame (domain, event_type)."""
        return spark.createDataFrame(self.pairs(), "domain string, event_type string")

    def raw_payload_schema(self) -> StructType:
        """Raw ``data`` struct: the union of all payload fields as text, plus ``meta``."""
        names: list[str] = []
        for d in self.domains.values():
            names += [f for f in d.payload_fields if f not in names]
        return StructType([StructField(n, StringType()) for n in names] + [StructField("meta", RAW_META)])

    def raw_schema(self) -> StructType:
        """Declared schema of one raw JSON event."""
        return StructType(
            [StructField(n, StringType()) for n in ENVELOPE] + [StructField("data", self.raw_payload_schema())]
        )


def flat_schema_rows(kinds: DataFrame) -> DataFrame:
    """Each registered domain's flat output schema, one row per column, derived from a registry table.

    Columns: domain, position (from 1), column_name, data_type (Spark's type
    name).  Positions 1-4 are the envelope; payload fields follow in the
    order the registry lists them, as ``data_<field>``.  Types of one domain
    must list the same fields, which is checked first.
    """
    Registry.from_table(kinds)
    domains = kinds.select("domain").distinct()
    envelope_types = {"timestamp": "timestamp"}
    envelope = domains.select(
        "domain",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                             F.lit(envelope_types.get(name, "string")).alias("data_type"))
                    for i, name in enumerate(ENVELOPE)
                ]
            )
        ),
    )
    # Field-only rules first, so that (domain, field) rules, applied last, take precedence.
    typed = F.lit("string")
    rules = sorted(PAYLOAD_TYPES.items(), key=lambda item: item[0][0] is not None)
    for (domain, name), data_type in rules:
        match = F.col("field") == name
        if domain is not None:
            match = match & (F.col("domain") == domain)
        typed = F.when(match, F.lit(data_type.simpleString())).otherwise(typed)
    payload = (
        kinds.select("domain", F.posexplode("payload_fields").alias("pos", "field"))
        .distinct()
        .select(
            "domain",
            (F.col("pos") + len(ENVELOPE) + 1).alias("position"),
            F.concat(F.lit("data_"), F.col("field")).alias("column_name"),
            typed.alias("data_type"),
        )
    )
    return envelope.unionByName(payload).select("domain", F.col("position").cast("int"), "column_name", "data_type")
