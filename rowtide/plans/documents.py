"""Per-patient documents assembled from eight clinical tables.

A patient's document holds the person and patient rows, names, addresses,
attributes, observations outside encounters, encounters with their
observations, and visits with the ids of their encounters. Observations of an
encounter with no current row get a stub encounter, and encounters of an
unknown visit a stub visit, so no child is lost. Only current rows appear,
and only owners with a current patient row (voided or not) get a document.

The primary form is *document parts*: one row per (patient, section, entry),
each carrying its row image. Parts are bounded in size whatever the patient,
so a patient owning a large share of all observations spreads over many
rows and tasks. :func:`assemble_documents` nests parts into one row per
patient for consumers that want the whole document and whose patients are
of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.typing import to_long
from rowtide.session import checkpoint_root

# Table -> (section, id field, owner field, parent field).
DOCUMENT_TABLES = {
    "person": ("person", "person_id", "person_id", None),
    "patient": ("patient", "patient_id", "patient_id", None),
    "person_name": ("names", "person_name_id", "person_id", None),
    "person_address": ("addresses", "person_address_id", "person_id", None),
    "person_attribute": ("attributes", "person_attribute_id", "person_id", None),
    "obs": ("obs", "obs_id", "person_id", "encounter_id"),
    "visit": ("visits", "visit_id", "patient_id", None),
    "encounter": ("encounters", "encounter_id", "patient_id", "visit_id"),
}
PART_COLUMNS = ["patient_id", "section", "entry_id", "parent_id", "stub", "image"]
PART_DDL = ("patient_id bigint, section string, entry_id bigint, parent_id bigint, "
            "stub boolean, image map<string,string>")


def _parts_of(table: str, current: DataFrame) -> DataFrame:
    section, id_field, owner_field, parent_field = DOCUMENT_TABLES[table]
    img = F.col("after")
    parent = to_long(img[parent_field]) if parent_field else F.lit(None).cast("bigint")
    df = current.select(to_long(img[owner_field]).alias("patient_id"),
                        F.lit(section).alias("section"),
                        to_long(img[id_field]).alias("entry_id"),
                        parent.alias("parent_id"), F.lit(False).alias("stub"),
                        img.alias("image"))
    if table == "obs":
        # Observations outside an encounter form their own section.
        df = df.withColumn("section", F.when(F.col("parent_id").isNull(), F.lit("standalone_obs"))
                           .otherwise(F.lit("encounter_obs")))
    return df


def document_parts(current: dict[str, DataFrame]) -> DataFrame:
    """Document parts from current row images (column ``after``) of the eight tables."""
    parts = [_parts_of(t, df) for t, df in current.items() if t in DOCUMENT_TABLES]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    # The parts feed the output and three stub and owner lookups; writing them once to
    # the checkpoint folder keeps the eight table scans from running per branch.
    checkpoint_root(allp.sparkSession)
    allp = allp.filter(F.col("patient_id").isNotNull()).checkpoint()

    encounters = allp.filter(F.col("section") == "encounters")
    visits = allp.filter(F.col("section") == "visits")
    # Distinct parent references first, so a patient's many observations of one
    # encounter count once before the anti-join.
    obs_parents = (allp.filter(F.col("section") == "encounter_obs")
                   .select("patient_id", F.col("parent_id").alias("entry_id")).distinct())
    stub_encounters = (obs_parents.join(encounters.select("entry_id"), "entry_id", "left_anti")
                       .select("patient_id", F.lit("encounters").alias("section"), "entry_id",
                               F.lit(None).cast("bigint").alias("parent_id"),
                               F.lit(True).alias("stub"),
                               F.lit(None).cast("map<string,string>").alias("image")))
    visit_refs = (encounters.filter(F.col("parent_id").isNotNull())
                  .select("patient_id", F.col("parent_id").alias("entry_id")).distinct())
    stub_visits = (visit_refs.join(visits.select("entry_id"), "entry_id", "left_anti")
                   .select("patient_id", F.lit("visits").alias("section"), "entry_id",
                           F.lit(None).cast("bigint").alias("parent_id"), F.lit(True).alias("stub"),
                           F.lit(None).cast("map<string,string>").alias("image")))
    everything = allp.unionByName(stub_encounters).unionByName(stub_visits)
    owners = (allp.filter(F.col("section") == "patient").select("patient_id").distinct())
    return everything.join(owners, "patient_id", "left_semi").select(*PART_COLUMNS)


def export_parts(parts: DataFrame) -> DataFrame:
    """Each part as one JSON line (nulls written out), keyed by patient, section and entry."""
    doc = F.to_json(F.struct(*[F.col(c) for c in PART_COLUMNS]), {"ignoreNullFields": "false"})
    return parts.select("patient_id", "section", "entry_id", doc.alias("document"))


def _by_entry_id(entries):
    """Entries sorted by their id (map images have no ordering of their own)."""
    return F.array_sort(entries, lambda a, b: F.when(a["entry_id"] < b["entry_id"], -1)
                        .when(a["entry_id"] > b["entry_id"], 1).otherwise(0))


def _entry_map(parts: DataFrame, section: str) -> DataFrame:
    return (parts.filter(F.col("section") == section)
            .groupBy("patient_id")
            .agg(F.map_from_entries(_by_entry_id(F.collect_list(F.struct("entry_id", "image"))))
                 .alias(section)))


def assemble_documents(parts: DataFrame) -> DataFrame:
    """One nested document per patient (for patients of bounded size).

    Observations are grouped per encounter and encounters per visit before
    grouping per patient, so no step multiplies children against each other.
    """
    pid = ["patient_id"]

    def one(section: str) -> DataFrame:
        return (parts.filter(F.col("section") == section)
                .groupBy("patient_id").agg(F.first("image").alias(section)))

    enc_obs = (parts.filter(F.col("section") == "encounter_obs")
               .groupBy("patient_id", F.col("parent_id").alias("entry_id"))
               .agg(F.map_from_entries(_by_entry_id(F.collect_list(F.struct("entry_id", "image"))))
                    .alias("obs")))
    encounters = (parts.filter(F.col("section") == "encounters")
                  .join(enc_obs, ["patient_id", "entry_id"], "left")
                  .groupBy("patient_id")
                  .agg(F.map_from_entries(_by_entry_id(F.collect_list(F.struct(
                      "entry_id", F.struct(F.col("entry_id").alias("encounter_id"),
                                           F.col("image").alias("encounter"), "obs"))))).alias("encounters")))
    visit_encs = (parts.filter((F.col("section") == "encounters") & F.col("parent_id").isNotNull())
                  .groupBy("patient_id", F.col("parent_id").alias("entry_id"))
                  .agg(F.array_sort(F.collect_list("entry_id")).alias("encounter_ids")))
    visits = (parts.filter(F.col("section") == "visits")
              .join(visit_encs, ["patient_id", "entry_id"], "left")
              .groupBy("patient_id")
              .agg(F.map_from_entries(_by_entry_id(F.collect_list(F.struct(
                  "entry_id", F.struct(F.col("entry_id").alias("visit_id"), F.col("image").alias("visit"),
                                       "encounter_ids"))))).alias("visits")))
    doc = one("patient")
    for piece in [one("person"), _entry_map(parts, "names"), _entry_map(parts, "addresses"),
                  _entry_map(parts, "attributes"), _entry_map(parts, "standalone_obs"),
                  encounters, visits]:
        doc = doc.join(piece, pid, "left")
    return doc


def document_stats(patient_rows: DataFrame) -> DataFrame:
    """Documents a bounded run emits (one per current patient row) and distinct patients."""
    return patient_rows.agg(F.count("*").alias("documents"),
                            F.count_distinct("patient_id").alias("patients"))
