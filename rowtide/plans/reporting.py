"""Reporting tables over time and over observations.

The daily census follows patients through the log in one pass: each row's history
becomes the days on which its state changed, the changes of a patient's rows are
put together, and the days on which the patient comes or goes are counted.

The fact table joins every live observation to its encounter, visit and patient.
One patient can own a large part of all observations; its rows are dealt to several
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.images import long_of
from rowtide.functions.typing import to_bool, typed_columns
from rowtide.operators.skew import spread_join
from rowtide.operators.state import ROW_KEY, current_by_id, log_order
from rowtide.plans import clinical
from rowtide.session import stored
from rowtide.sources.change_log import decode_records, events_of_table, only_topics, topic_name


def daily_patient_census(raw: DataFrame, server: str = clinical.DEFAULT_SERVER, db: str = clinical.DEFAULT_DB) -> DataFrame:
    """``(day, patients, added, removed)`` for every UTC day from the first record to the last.

    A patient is there at a day's end if, by the records up to then, its patient row
    and its person row are both current and not voided. Comings and goings within a
    day cancel out. Repeated records change nothing.
    """
    events = decode_records(only_topics(raw, [topic_name(server, db, t) for t in ("patient", "person")]),
                            distinct=False, extra=("timestamp",))
    after = F.col("after")
    live = (F.col("op") != F.lit("DELETE")) & ~to_bool(after["voided"])
    owner = F.when(F.col("table") == "patient", long_of("patient_id", after)).otherwise(long_of("person_id", after))
    # Each row's last state of each day, while no later record came on an earlier day.
    states = (events.select(*ROW_KEY, F.to_date("timestamp").alias("day"), log_order().alias("place"),
                            F.when(live, owner).alias("there"))
              .groupBy(*ROW_KEY, "day").agg(F.max("place").alias("place"), F.max_by("there", "place").alias("there")))
    by_day = Window.partitionBy(*ROW_KEY).orderBy("day")
    earlier = F.max("place").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    states = (states.withColumn("earlier", earlier).filter("earlier is null or place > earlier")
              .withColumn("was", F.lag("there").over(by_day)).filter(~F.col("there").eqNullSafe(F.col("was"))))
    changes = (states.select("table", "day", F.explode(F.array(
        F.struct(F.col("there").alias("patient_id"), F.lit(1).alias("n")),
        F.struct(F.col("was").alias("patient_id"), F.lit(-1).alias("n")))).alias("c"))
        .select("day", "c.patient_id", *[F.when(F.col("table") == t, F.col("c.n")).otherwise(0).alias(t) for t in ("patient", "person")])
        .filter("patient_id is not null")
        .groupBy("patient_id", "day").agg(F.sum("patient").alias("patient"), F.sum("person").alias("person")))
    of_patient = Window.partitionBy("patient_id").orderBy("day")
    present = ((F.sum("patient").over(of_patient) > 0) & (F.sum("person").over(of_patient) > 0)).cast("long")
    moves = (changes.select("patient_id", "day", present.alias("present"))
             .withColumn("move", F.col("present") - F.coalesce(F.lag("present").over(of_patient), F.lit(0)))
             .groupBy("day").agg(F.count_if(F.col("move") > 0).alias("added"), F.count_if(F.col("move") < 0).alias("removed")))
    days = (raw.agg(F.to_date(F.min("timestamp")).alias("a"), F.to_date(F.max("timestamp")).alias("b")).filter("a is not null")
            .select(F.explode(F.sequence("a", "b")).alias("day")))
    counted = days.join(moves, "day", "left").na.fill(0, ["added", "removed"])
    # One row a day, so the running total is small.
    return counted.select("day", F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("day")).alias("patients"),
                          "added", "removed")


OBSERVATION = ["obs_id", "person_id", "encounter_id", "concept_id", "obs_datetime", "value_coded", "value_numeric", "value_text",
               "value_datetime"]
FACT_COLUMNS = ["obs_id", "patient_id", "gender", "birthdate", "emr_id", "encounter_id", "encounter_type", "encounter_datetime",
                "location_id", "visit_id", "visit_started", "concept_id", "obs_datetime", "value_coded", "value_numeric",
                "value_text", "value_datetime"]
VISIT_STARTED = clinical.Field("visit_started", clinical.TIMESTAMP, ["date_started"])


def observation_facts(raw: DataFrame, patients: DataFrame, server: str = clinical.DEFAULT_SERVER,
                      db: str = clinical.DEFAULT_DB) -> DataFrame:
    """One row for each live observation of one of ``patients``, with its encounter, visit and patient.

    ``patients`` is the flat patient table. What belongs to an encounter or visit that
    is voided or missing stays null.
    """
    def live(table: str, id_field: str, fields: list) -> DataFrame:
        row = F.struct(*typed_columns("after", fields), to_bool(F.col("after")["voided"]).alias("_voided"))
        rows = current_by_id(events_of_table(raw, table, server, db), long_of(id_field, F.col("after")), row)
        return rows.select("row.*").filter("not _voided").drop("_voided")

    visits = live("visit", "visit_id", [*clinical.fields("visit", ["visit_id"]), VISIT_STARTED])
    encounters = live("encounter", "encounter_id", clinical.fields(
        "encounter", ["encounter_id", "encounter_type", "encounter_datetime", "location_id", "visit_id"]))
    observations = stored(live("obs", "obs_id", clinical.fields("obs", OBSERVATION))
                          .withColumnRenamed("person_id", "patient_id"), "observations")
    people = patients.select("patient_id", "gender", "birthdate", "emr_id")
    owned = stored(spread_join(observations, people, "patient_id"), "owned-observations")
    return spread_join(owned, encounters.join(visits, "visit_id", "left"), "encounter_id", "left").select(*FACT_COLUMNS)
