"""Column expressions that read raw event text into typed values.

Every function here takes and returns a ``Column`` built from Spark's own
functions, so the work stays inside whole-stage code generation and never
crosses into Python.  None of them depends on the session time zone:
zoneless event text is always read as UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Leading calendar date of an event's time text: yyyy-MM-dd.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Leading date and hour: yyyy-MM-ddTHH.
HOUR_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}"
# ISO-8601 instant text accepted as an event time: whole seconds, optional
# fraction, optional Z or +hh:mm / -hh:mm zone.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Integer text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# JSON text from the last match up to the next number, passing over strings whole; the second also passes integers.
JSON_STRING = r"""(?s:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
JSON_UP_TO_NUMBER = rf"""\G((?:{JSON_STRING}|[^"'0-9-]++)*+)"""
JSON_UP_TO_FRACTION = rf"""\G((?:{JSON_STRING}|[^"'0-9-]++|-?[0-9]++(?![.eE]))*+)"""
JSON_NUMBER = r"(-?[0-9][0-9.eE+-]*+)"

AMOUNT_TYPE = DecimalType(10, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def event_date(ts_text: Column | str) -> Column:
    """The valid calendar date that starts the time text, else null.

    Whatever follows the date, a zone offset included, is ignored, so
    ``2024-03-29T23:30:00-05:00`` belongs to 29 March even though the instant
    falls on 30 March in UTC.  Impossible dates such as 2024-02-30 give null.
    """
    t = _col(ts_text)
    return F.when(t.rlike(DATE_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def event_hour(ts_text: Column | str) -> Column:
    """Hour of day (0-23) written after the leading date, else null."""
    t = _col(ts_text)
    hour = F.substring(t, 12, 2).try_cast("int")
    return F.when(t.rlike(HOUR_PREFIX) & event_date(t).isNotNull() & (hour <= 23), hour)


def instant(ts_text: Column | str) -> Column:
    """Time text as a UTC instant (``TimestampType``), else null.

    Zoneless text is read as UTC, ``Z`` and ``+hh:mm`` offsets are honoured
    and fractional seconds are kept.  Anything outside that form, and any
    impossible date or time, gives null instead of failing the job.
    """
    t = _col(ts_text)
    zoned = F.when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def utc_literal(value: datetime | str) -> Column:
    """An instant given by a caller (a cutoff, a last run) as a literal; zoneless values are UTC."""
    moment = value if isinstance(value, datetime) else datetime.fromisoformat(str(value).strip())
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment)


def utc_midnight(day: Column | str) -> Column:
    """The UTC instant at which a calendar date begins."""
    return F.concat(F.date_format(_col(day), "yyyy-MM-dd"), F.lit("T00:00:00Z")).try_cast("timestamp")


def int_of(text: Column | str) -> Column:
    """Integer text (sign and outer white space allowed) within int range, else null."""
    s = strip_space(text)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def bigint_of(text: Column | str) -> Column:
    """Integer text (sign and outer white space allowed) within bigint range, else null."""
    s = strip_space(text)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def amount_of(text: Column | str, data_type: DecimalType = AMOUNT_TYPE) -> Column:
    """Decimal text rounded half up to the type's scale; null if unreadable or too large.

    The text is parsed as an exact decimal, never through a double, so
    ``1.005`` becomes 1.01 and ``7.1e2`` becomes 710.00.
    """
    s = strip_space(text)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(data_type))


def date_path(day: Column | str) -> Column:
    """Zero-padded ``yyyy/MM/dd/`` path text of a date."""
    return F.date_format(_col(day), "yyyy/MM/dd/")


def numbers_as_text(line: Column | str) -> Column:
    """JSON text with each number put in quotes, so that readers of text fields give it as written.

    Spark's ``from_json`` would turn 7.10 into 7.1 and 1e3 into 1000.0.
    """
    return F.regexp_replace(_col(line), JSON_UP_TO_NUMBER + JSON_NUMBER, '$1"$2"')


def fractions_marked(line: Column | str) -> Column:
    """JSON text with 0.5 for each number that has a fraction or exponent, which variants else drop from 5.0."""
    return F.regexp_replace(_col(line), JSON_UP_TO_FRACTION + JSON_NUMBER, "$1 0.5")


def json_problem(line: Column | str) -> Column:
    """Why a delivered line is not one JSON object, or null when it is one.

    ``empty`` for empty or blank text, ``not_json`` for text that is not one
    valid JSON value (broken, truncated or with trailing characters) and
    ``not_object`` for valid JSON that is not an object.  Validity is judged
    by Spark's JSON tokenizer: the line must count as one element both alone in
    an array and with another element after it, so nothing can follow the value.
    """
    t = _col(line)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    valid = F.coalesce(alone & followed, F.lit(False))
    return (
        F.when(t.isNull() | (strip_space(t) == ""), F.lit("empty"))
        .when(~valid, F.lit("not_json"))
        .when(~strip_space(t).startswith("{"), F.lit("not_object"))
    )
