"""The medical-records preset: which tables exist and how their images are typed.

Jobs take table names, servers and column lists as parameters; this module
holds the defaults for the clinical database the jobs were written for.
"""

from __future__ import annotations

from rowtide.functions.typing import BOOL, DATE, DOUBLE, LONG, STRING, TIMESTAMP, Field

DEFAULT_SERVER = "emr_east"
DEFAULT_DB = "clinic"

PERSON = [
    Field("person_id", LONG), Field("uuid", STRING), Field("gender", STRING),
    Field("birthdate", DATE), Field("birthdate_estimated", BOOL), Field("dead", BOOL),
    Field("death_date", TIMESTAMP),
    # The log spells this column deathdate_estimated; the table calls it death_date_estimated.
    Field("death_date_estimated", BOOL, ["deathdate_estimated", "death_date_estimated"]),
    Field("cause_of_death", LONG), Field("cause_of_death_non_coded", STRING),
    Field("creator", LONG), Field("date_created", TIMESTAMP), Field("date_changed", TIMESTAMP),
    Field("voided", BOOL), Field("date_voided", TIMESTAMP), Field("void_reason", STRING),
]

PATIENT = [
    Field("patient_id", LONG), Field("creator", LONG), Field("date_created", TIMESTAMP),
    Field("changed_by", LONG), Field("date_changed", TIMESTAMP), Field("voided", BOOL),
    Field("voided_by", LONG), Field("date_voided", TIMESTAMP), Field("void_reason", STRING),
    Field("allergy_status", STRING),
]

PERSON_NAME = [
    Field("person_name_id", LONG), Field("person_id", LONG), Field("given_name", STRING),
    Field("middle_name", STRING), Field("family_name", STRING), Field("preferred", BOOL),
    Field("date_created", TIMESTAMP), Field("date_changed", TIMESTAMP), Field("voided", BOOL),
]

PERSON_ADDRESS = [
    Field("person_address_id", LONG), Field("person_id", LONG),
    Field("state_province", STRING), Field("city_village", STRING),
    Field("address1", STRING), Field("address2", STRING), Field("address3", STRING),
    Field("preferred", BOOL), Field("date_created", TIMESTAMP), Field("voided", BOOL),
]

PATIENT_IDENTIFIER = [
    Field("patient_identifier_id", LONG), Field("patient_id", LONG), Field("identifier", STRING),
    Field("identifier_type", LONG), Field("preferred", BOOL), Field("location_id", LONG),
    Field("creator", LONG), Field("date_created", TIMESTAMP), Field("voided", BOOL),
]

PATIENT_IDENTIFIER_TYPE = [
    Field("patient_identifier_type_id", LONG), Field("name", STRING),
]

ENCOUNTER = [
    Field("encounter_id", LONG), Field("encounter_type", LONG), Field("patient_id", LONG),
    Field("location_id", LONG), Field("form_id", LONG), Field("encounter_datetime", TIMESTAMP),
    Field("creator", LONG), Field("date_created", TIMESTAMP), Field("voided", BOOL),
    Field("voided_by", LONG), Field("date_voided", TIMESTAMP), Field("void_reason", STRING),
    Field("uuid", STRING), Field("changed_by", LONG), Field("date_changed", TIMESTAMP),
    Field("visit_id", LONG),
]

OBS = [
    Field("obs_id", LONG), Field("person_id", LONG), Field("encounter_id", LONG),
    Field("concept_id", LONG), Field("obs_datetime", TIMESTAMP), Field("value_coded", LONG),
    Field("value_numeric", DOUBLE), Field("value_text", STRING),
    Field("value_datetime", TIMESTAMP), Field("date_created", TIMESTAMP), Field("voided", BOOL),
    Field("previous_version", LONG),
]

VISIT = [
    Field("visit_id", LONG), Field("patient_id", LONG), Field("date_created", TIMESTAMP),
    Field("voided", BOOL),
]

RELATIONSHIP = [
    Field("relationship_id", LONG), Field("person_a", LONG), Field("person_b", LONG),
    Field("voided", BOOL),
]

PATIENT_PROGRAM = [Field("patient_program_id", LONG), Field("patient_id", LONG), Field("voided", BOOL)]
ORDERS = [Field("order_id", LONG), Field("patient_id", LONG), Field("encounter_id", LONG),
          Field("voided", BOOL)]
ALLERGY = [Field("allergy_id", LONG), Field("patient_id", LONG), Field("voided", BOOL)]

TABLE_FIELDS = {
    "person": PERSON,
    "patient": PATIENT,
    "person_name": PERSON_NAME,
    "person_address": PERSON_ADDRESS,
    "patient_identifier": PATIENT_IDENTIFIER,
    "patient_identifier_type": PATIENT_IDENTIFIER_TYPE,
    "encounter": ENCOUNTER,
    "obs": OBS,
    "visit": VISIT,
    "relationship": RELATIONSHIP,
    "patient_program": PATIENT_PROGRAM,
    "orders": ORDERS,
    "allergy": ALLERGY,
}


def fields(table: str, names: list[str] | None = None) -> list[Field]:
    """The preset fields of ``table``, optionally only ``names`` in that order."""
    all_fields = TABLE_FIELDS[table]
    if names is None:
        return list(all_fields)
    by_name = {f.name: f for f in all_fields}
    return [by_name[n] for n in names]


# Tables the clinical capture subscribes to (database ``clinic``).
CAPTURED_TABLES = [
    "person", "patient", "person_name", "person_address", "person_attribute",
    "patient_identifier", "patient_identifier_type", "relationship", "encounter", "obs",
    "visit", "visit_attribute", "orders", "drug_order", "patient_program", "patient_state",
    "allergy",
]

# Routing groups of the event stream.
PERSON_TABLES = ["person", "person_name", "person_address", "person_attribute"]
PATIENT_TABLES = ["patient", "patient_identifier"]
PROGRAM_TABLES = ["patient_program", "patient_state", "patient_program_attribute"]

# Columns of the flat patient reporting table, in order.
FLAT_PATIENT_COLUMNS = [
    "patient_id", "uuid", "gender", "birthdate", "birthdate_estimated", "dead",
    "cause_of_death", "cause_of_death_non_coded", "death_date", "death_date_estimated",
    "creator", "date_created", "emr_id", "given_name", "family_name",
]
FLAT_PATIENT_DDL = (
    "patient_id bigint, uuid string, gender string, birthdate date, "
    "birthdate_estimated boolean, dead boolean, cause_of_death bigint, "
    "cause_of_death_non_coded string, death_date timestamp, death_date_estimated boolean, "
    "creator bigint, date_created timestamp, emr_id string, given_name string, "
    "family_name string"
)
# The search index puts the identifier and names straight after the uuid.
SEARCH_INDEX_COLUMNS = (FLAT_PATIENT_COLUMNS[:2] + ["emr_id", "given_name", "family_name"]
                        + FLAT_PATIENT_COLUMNS[2:12])

DEFAULT_ID_TYPE = "EMR ID"
