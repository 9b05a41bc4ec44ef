"""Row-image helpers: the current image, field edits, keys and column diffs.

All are Column expressions over the ``before``/``after`` maps of an event, so
the same definitions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.typing import epoch_millis_to_timestamp, to_bool, to_long


def values() -> Column:
    """The event's current image: ``before`` for a DELETE, ``after`` otherwise."""
    return F.when(F.col("op") == F.lit("DELETE"), F.col("before")).otherwise(F.col("after"))


def with_values(events: DataFrame) -> DataFrame:
    return events.withColumn("values", values())


def value_of(field: str, image: Column | None = None) -> Column:
    img = values() if image is None else image
    return img.getItem(field)


def long_of(field: str, image: Column | None = None) -> Column:
    return to_long(value_of(field, image))


def owner() -> Column:
    """The person that owns an event: ``person_id`` of its values, else ``patient_id``."""
    return F.coalesce(long_of("person_id"), long_of("patient_id"))


def set_field(image: Column, name: str, value: Column) -> Column:
    """``image`` with entry ``name`` set to ``value``; a null or empty image stays as it is."""
    others = F.map_filter(image, lambda k, v: k != F.lit(name))
    updated = F.map_concat(others, F.create_map(F.lit(name), value.cast("string")))
    return F.when(image.isNull() | (F.size(image) == 0), image).otherwise(updated)


def add_field(events: DataFrame, name: str, value: Column) -> DataFrame:
    """Set field ``name`` in both row images of every event."""
    return (events.withColumn("before", set_field(F.col("before"), name, value))
            .withColumn("after", set_field(F.col("after"), name, value)))


def alias_person_patient(person_id: Column, patient_id: Column) -> tuple[Column, Column]:
    """Fill whichever of the two ids is missing from the other (a patient is a person)."""
    return F.coalesce(person_id, patient_id), F.coalesce(patient_id, person_id)


def is_snapshot() -> Column:
    """True unless ``snapshot`` is exactly ``false``; a missing flag counts as a snapshot."""
    return ~F.col("snapshot").eqNullSafe(F.lit("false"))


def is_deleted() -> Column:
    """True when ``after`` is null or empty, or voided by the boolean rule."""
    after = F.col("after")
    voided = to_bool(after.getItem("voided"))
    return (after.isNull() | (F.size(after) == 0) | F.coalesce(voided, F.lit(False)))


ENTITY_ID_FIELDS = ["person_id", "patient_id", "encounter_id", "visit_id", "patient_program_id"]


def entity_keys(events: DataFrame) -> DataFrame:
    """Server, uuid, creation time, the entity ids and the owner of every event."""
    return events.select(
        "topic", "partition", "seq", "server",
        value_of("uuid").alias("uuid"),
        epoch_millis_to_timestamp(value_of("date_created")).alias("date_created"),
        *[long_of(f).alias(f) for f in ENTITY_ID_FIELDS],
        owner().alias("owner"))


def column_changes(events: DataFrame) -> DataFrame:
    """One row per column whose text value changed, with old and new values.

    With both images, every field name of either image whose values differ
    null-safely (a missing entry equals null). Without ``before``, every
    non-null field of ``after`` with old null; without ``after``, every
    non-null field of ``before`` with new null.
    """
    before, after = F.col("before"), F.col("after")
    names = F.array_distinct(F.concat(F.coalesce(F.map_keys(before), F.array().cast("array<string>")),
                                      F.coalesce(F.map_keys(after), F.array().cast("array<string>"))))
    diffs = F.filter(
        F.transform(names, lambda k: F.struct(k.alias("column"), before[k].alias("old"),
                                              after[k].alias("new"))),
        lambda s: ~s["old"].eqNullSafe(s["new"]))
    return (events.select("topic", "partition", "seq", F.explode(diffs).alias("c"))
            .select("topic", "partition", "seq", F.col("c.column").alias("column"),
                    F.col("c.old").alias("old"), F.col("c.new").alias("new")))
