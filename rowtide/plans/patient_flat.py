"""The flat patient reporting table and the joins it is built from.

The table has one row per patient whose current patient and person rows are
both unvoided, with the person's demographics, the preferred name and the
preferred identifier of one identifier type. Everything is recomputed from
current source rows, so inserts, updates and deletes in any of the five
source tables are reflected exactly; there is no retraction logic to get
wrong.

The joins all key on the patient (``patient_id = person_id``). The name and
identifier choices are aggregates on that same key, so after adaptive
planning the joins reuse their hash partitioning instead of re-shuffling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.preferred import active, preferred_identifier, preferred_rows
from rowtide.operators.state import materialize, materialize_then_and_now
from rowtide.plans import clinical
from rowtide.sources.change_log import events_of_table

PERSON_COLUMNS = ["uuid", "gender", "birthdate", "birthdate_estimated", "dead", "cause_of_death",
                  "cause_of_death_non_coded", "death_date", "death_date_estimated", "creator",
                  "date_created"]

FLAT_SOURCE_TABLES = ["person", "patient", "person_name", "patient_identifier",
                      "patient_identifier_type"]

# Columns of each source table that the flat table reads.
FLAT_FIELDS = {
    "person": ["person_id", "voided", *PERSON_COLUMNS],
    "patient": ["patient_id", "voided"],
    "person_name": ["person_name_id", "person_id", "given_name", "family_name", "preferred",
                    "date_created", "voided"],
    "patient_identifier": ["patient_identifier_id", "patient_id", "identifier", "identifier_type",
                           "preferred", "date_created", "voided"],
    "patient_identifier_type": ["patient_identifier_type_id", "name"],
}


def current_table(raw: DataFrame, table: str, server: str = clinical.DEFAULT_SERVER,
                  db: str = clinical.DEFAULT_DB, fields=None) -> DataFrame:
    """Typed current rows of ``table`` from raw change records."""
    events = events_of_table(raw, table, server, db)
    return materialize(events, fields or clinical.fields(table))


@dataclass
class FlatSources:
    """Current rows of the five tables the flat patient table reads."""
    person: DataFrame
    patient: DataFrame
    person_name: DataFrame
    patient_identifier: DataFrame
    patient_identifier_type: DataFrame

    @classmethod
    def from_raw(cls, raw: DataFrame, server: str = clinical.DEFAULT_SERVER,
                 db: str = clinical.DEFAULT_DB) -> "FlatSources":
        # Only the columns the flat table reads are typed, so the per-row
        # aggregates shuffle those and nothing else.
        return cls(**{t: current_table(raw, t, server, db, clinical.fields(t, FLAT_FIELDS[t]))
                      for t in FLAT_SOURCE_TABLES})


def typed_identifiers(identifiers: DataFrame, id_types: DataFrame) -> DataFrame:
    """Identifiers joined to the current name of their type; unknown types drop out."""
    types = id_types.select(F.col("patient_identifier_type_id").alias("identifier_type"),
                            F.col("name").alias("type_name"))
    return identifiers.join(types, "identifier_type").select(
        "patient_identifier_id", "patient_id", "identifier", "type_name", "preferred", "voided",
        "date_created")


def patient_person(patient: DataFrame, person: DataFrame) -> DataFrame:
    """Current unvoided patients joined to their current unvoided person rows."""
    people = active(person).select(F.col("person_id").alias("patient_id"), *PERSON_COLUMNS)
    return active(patient).select("patient_id").join(people, "patient_id", "inner")


def patient_flat(src: FlatSources, id_type: str = clinical.DEFAULT_ID_TYPE) -> DataFrame:
    """The flat patient table: demographics, preferred name, preferred ``id_type`` identifier."""
    base = patient_person(src.patient, src.person)
    names = (preferred_rows(active(src.person_name), ["person_id"], "person_name_id",
                            ["given_name", "family_name"])
             .select(F.col("person_id").alias("patient_id"), "given_name", "family_name"))
    # Filter the type table before joining, so patients holding only other types stay.
    wanted_types = src.patient_identifier_type.filter(F.col("name") == F.lit(id_type))
    ids = (preferred_identifier(typed_identifiers(src.patient_identifier, wanted_types))
           .select("patient_id", F.col("identifier").alias("emr_id")))
    flat = base.join(names, "patient_id", "left").join(ids, "patient_id", "left")
    return flat.select(*clinical.FLAT_PATIENT_COLUMNS)


def flat_sources_then_and_now(raw: DataFrame, cutoff, server: str = clinical.DEFAULT_SERVER,
                              db: str = clinical.DEFAULT_DB) -> tuple[FlatSources, FlatSources]:
    """Source tables as of a record-time ``cutoff`` and at the end, decoding the log once."""
    then, now = {}, {}
    for t in FLAT_SOURCE_TABLES:
        events = events_of_table(raw, t, server, db, extra=("timestamp",))
        then[t], now[t] = materialize_then_and_now(events, clinical.fields(t, FLAT_FIELDS[t]), cutoff)
    return FlatSources(**then), FlatSources(**now)


def patient_flat_from_raw(raw: DataFrame, id_type: str = clinical.DEFAULT_ID_TYPE,
                          server: str = clinical.DEFAULT_SERVER,
                          db: str = clinical.DEFAULT_DB) -> DataFrame:
    return patient_flat(FlatSources.from_raw(raw, server, db), id_type)


def raw_as_of(raw: DataFrame, as_of) -> DataFrame:
    """Records appended at or before ``as_of`` (record time, not event time)."""
    return raw.filter(F.col("timestamp") <= F.lit(as_of).cast("timestamp"))
