"""Typing of row images.

Row images arrive as ``map<string,string>``: every JSON value rendered as
text. These Column builders turn entries into typed values with the
database's conventions: booleans as 0/1 (or true/false), dates as days since
the epoch, datetimes as milliseconds since the epoch, all in UTC. They are
plain Column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds a typed column can take.
LONG = "long"
INT = "int"
DOUBLE = "double"
STRING = "string"
BOOL = "bool"
DATE = "date"          # days since 1970-01-01
TIMESTAMP = "timestamp"  # milliseconds since the epoch, UTC

SPARK_TYPES = {
    LONG: "bigint", INT: "int", DOUBLE: "double", STRING: "string",
    BOOL: "boolean", DATE: "date", TIMESTAMP: "timestamp",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bool(text) -> Column:
    """Database boolean from text.

    A number is true only when its integer part is 1 (``1``, ``1.0``, ``1.7``);
    other text is true only when it equals ``true`` in any case; null stays
    null. ``cast("boolean")`` is avoided on purpose: it makes 2 true.
    """
    t = _col(text)
    num = t.try_cast("double")
    return (F.when(t.isNull(), F.lit(None).cast("boolean"))
            .when(num.isNotNull(), (num >= 1) & (num < 2))
            .otherwise(F.lower(t) == F.lit("true")))


def to_long(text) -> Column:
    """Integer id from text; null when missing or not a whole number."""
    t = _col(text)
    as_double = t.try_cast("double")
    return F.coalesce(t.try_cast("bigint"),
                      F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")))


def epoch_days_to_date(value) -> Column:
    """Days since 1970-01-01 (may be negative) to a date; null stays null."""
    return F.date_from_unix_date(_col(value).try_cast("int"))


# A timestamp holds microseconds in 64 bits.
MAX_MILLIS = (2**63 - 1) // 1000


def epoch_millis_to_timestamp(value) -> Column:
    """Milliseconds since the epoch to a UTC timestamp; null and out-of-range values are null."""
    ms = _col(value).try_cast("bigint")
    return F.when(ms.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(ms))


def epoch_micros_to_timestamp(value) -> Column:
    """Microseconds since the epoch (high-precision datetimes) to a timestamp."""
    return F.timestamp_micros(_col(value).try_cast("bigint"))


def typed_value(text, kind: str) -> Column:
    """One text entry converted to ``kind``."""
    if kind == LONG:
        return to_long(text)
    if kind == INT:
        return to_long(text).try_cast("int")
    if kind == DOUBLE:
        return _col(text).try_cast("double")
    if kind == STRING:
        return _col(text).cast("string")
    if kind == BOOL:
        return to_bool(text)
    if kind == DATE:
        return epoch_days_to_date(text)
    if kind == TIMESTAMP:
        return epoch_millis_to_timestamp(text)
    raise ValueError(f"unknown kind {kind!r}")


class Field:
    """An output column read from one or more image fields (first non-null wins)."""

    def __init__(self, name: str, kind: str, sources: Sequence[str] | None = None):
        self.name = name
        self.kind = kind
        self.sources = tuple(sources) if sources else (name,)

    def from_image(self, image: Column) -> Column:
        parts = [image.getItem(s) for s in self.sources]
        text = parts[0] if len(parts) == 1 else F.coalesce(*parts)
        return typed_value(text, self.kind).alias(self.name)

    @property
    def ddl(self) -> str:
        return f"`{self.name}` {SPARK_TYPES[self.kind]}"


def typed_columns(image, fields: Iterable[Field]) -> list[Column]:
    """Typed columns for ``fields`` read out of the map column ``image``."""
    img = _col(image)
    return [f.from_image(img) for f in fields]


def schema_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f.ddl for f in fields)
