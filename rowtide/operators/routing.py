"""Stateless filters and flags over change events.

Every function here is a row-wise filter or projection, so it works the same
on batch and streaming DataFrames and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import is_deleted, is_snapshot, value_of
from rowtide.functions.typing import to_bool
from rowtide.plans import clinical


def classify_events(events: DataFrame) -> DataFrame:
    """Adds ``is_snapshot`` and ``is_deleted`` flags."""
    return events.withColumn("is_snapshot", is_snapshot()).withColumn("is_deleted", is_deleted())


def capture_allowlist(events: DataFrame, db: str, tables: Sequence[str] = ()) -> DataFrame:
    """Events of the listed tables of database ``db``; an empty list keeps every table."""
    out = events.filter(F.col("db") == F.lit(db))
    if tables:
        out = out.filter(F.col("table").isin(list(tables)))
    return out


def filter_table(events: DataFrame, name: str) -> DataFrame:
    """Events of table ``name``, matched exactly and case-sensitively."""
    return events.filter(F.col("table") == F.lit(name))


def _obs_with_encounter():
    return value_of("encounter_id").isNotNull()


def person_events(events: DataFrame, db: str = clinical.DEFAULT_DB) -> DataFrame:
    """Events owned by a person directly: person tables and obs outside any encounter."""
    t = F.col("table")
    keep = t.isin(clinical.PERSON_TABLES) | ((t == F.lit("obs")) & ~_obs_with_encounter())
    return events.filter((F.col("db") == F.lit(db)) & keep)


def patient_events(events: DataFrame, db: str = clinical.DEFAULT_DB) -> DataFrame:
    """Events of the patient and patient-identifier tables."""
    return events.filter((F.col("db") == F.lit(db)) & F.col("table").isin(clinical.PATIENT_TABLES))


def encounter_events(events: DataFrame, db: str = clinical.DEFAULT_DB) -> DataFrame:
    """Encounter events and obs recorded in an encounter (DELETEs judged by their old row)."""
    t = F.col("table")
    keep = (t == F.lit("encounter")) | ((t == F.lit("obs")) & _obs_with_encounter())
    return events.filter((F.col("db") == F.lit(db)) & keep)


def program_events(events: DataFrame, db: str = clinical.DEFAULT_DB) -> DataFrame:
    """Events of program enrollments, their states and attributes."""
    return events.filter((F.col("db") == F.lit(db)) & F.col("table").isin(clinical.PROGRAM_TABLES))


def drop_voided_snapshot(events: DataFrame) -> DataFrame:
    """Drops snapshot READs of rows already voided; every other event is kept."""
    voided = F.coalesce(to_bool(F.col("after").getItem("voided")), F.lit(False))
    return events.filter(~((F.col("op") == F.lit("READ")) & voided))
