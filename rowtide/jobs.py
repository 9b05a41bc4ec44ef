"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds one parquet dataset per table (``change_records``,
``capture_lines``, ``db_patient``, ``db_encounter``, ``db_columns``). The jobs
wire the library's operators to those tables with the clinical defaults;
every parameter they fix is a keyword argument of the operator they call.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import images, temporal
from rowtide.functions.typing import to_long, typed_columns
from rowtide.operators import audit, census, counts, enrich, graph, routing, sessions, state
from rowtide.operators import preferred as pref
from rowtide.operators.state import ROW_KEY
from rowtide.plans import changelog, clinical, documents, nested_documents, reconcile, reporting, sql_views
from rowtide.plans.patient_flat import (FLAT_FIELDS, FLAT_SOURCE_TABLES, FlatSources, current_table,
                                        flat_sources_then_and_now, patient_flat, patient_flat_from_raw, raw_as_of)
from rowtide.plans.patient_flat import patient_person as _patient_person
from rowtide.plans.patient_flat import typed_identifiers as _typed_identifiers
from rowtide.session import stored, work_dir
from rowtide.sources import capture_lines, change_log, ordered_log, snapshot
from rowtide.sources.tables import load, spread_rows, table_path
from rowtide.streaming import documents as doc_stream
from rowtide.streaming import flat_view, live_tables, mirror, sinks
from rowtide.streaming.live_counts import LiveGroupCounts
from rowtide.streaming.keyed_table import KeyedTable, batch_paths
from rowtide.streaming.replay import EventReplay

LOG = logging.getLogger("rowtide.jobs")
SERVER = clinical.DEFAULT_SERVER
DB = clinical.DEFAULT_DB


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_rows(load(spark, data_dir, "change_records").select(*change_log.RAW_COLUMNS), *change_log.POSITION)


def _events(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return change_log.decode_records(_raw(spark, data_dir), **kw)


# ---------------------------------------------------------------- sources

def scan_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the flat table's five topics within the first half of 2024."""
    pattern = r"^emr_east\.clinic\.(person|patient|person_name|patient_identifier|patient_identifier_type)$"
    return change_log.scan_topics(_raw(spark, data_dir), pattern,
                                  "2024-01-01T00:00:00Z", "2024-07-01T00:00:00Z")


def _decoded_once(raw: DataFrame) -> DataFrame:
    """Events of ``raw``, whose other records go to a quarantine table.

    Records are parsed and written once, the rejected ones in a folder of their own;
    only these keep their raw value.
    """
    rejected = F.col("reason").isNotNull()
    parsed = (change_log.parse_records(raw).withColumn("value", F.when(rejected, F.col("value")))
              .withColumn("rejected", rejected))
    path = f"{work_dir(raw.sparkSession, 'parsed')}/rows"
    parsed.write.partitionBy("rejected").parquet(path)
    parsed = raw.sparkSession.read.schema(parsed.schema).parquet(path)
    stored(change_log.rejects_from_parsed(parsed.filter("rejected")), "quarantine")
    return change_log.events_from_parsed(parsed.filter("not rejected"))


def decode_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable change record as one change event; the others go to a quarantine table."""
    return _decoded_once(_raw(spark, data_dir)).dropDuplicates(["topic", "partition", "seq"])


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not decode, with the reason, written as the quarantine table."""
    return stored(change_log.decode_rejects(_raw(spark, data_dir)), "quarantine")


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log compacted to the last record per key, tombstoned keys removed; written as a table."""
    return stored(change_log.compact_change_log(_raw(spark, data_dir)), "compacted-log")


# ---------------------------------------------------------------- current tables

def current_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current person rows, typed, from the east server's change log (voided rows kept)."""
    return stored(current_table(_raw(spark, data_dir), "person"), "current-person")


def current_person_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current person_name rows, typed (voided rows kept)."""
    return stored(current_table(_raw(spark, data_dir), "person_name"), "current-person-name")


def current_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current encounter rows, typed (voided rows kept)."""
    cols = ["encounter_id", "encounter_type", "patient_id", "location_id", "form_id",
            "encounter_datetime", "date_created", "date_changed", "voided", "date_voided",
            "visit_id", "uuid"]
    return stored(current_table(_raw(spark, data_dir), "encounter", fields=clinical.fields("encounter", cols)), "current-encounter")


def current_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current observation rows, typed; the largest and most skewed table."""
    return stored(current_table(_raw(spark, data_dir), "obs"), "current-obs")


def active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patient rows whose voided flag is false."""
    patients = current_table(_raw(spark, data_dir), "patient")
    return pref.active(patients).select("patient_id", "date_created", "date_changed",
                                        "allergy_status")


# ---------------------------------------------------------------- flat patient table

def patient_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat patient reporting table over the whole log.

    Written besides it: the quarantine of its topics, the five current tables it is
    made from, and the keyed upserts that publish it.
    """
    topics = [change_log.topic_name(SERVER, DB, t) for t in FLAT_SOURCE_TABLES]
    events = _decoded_once(change_log.only_topics(_raw(spark, data_dir), topics))
    tables = {t: stored(state.materialize(events.filter(F.col("table") == t), clinical.fields(t, FLAT_FIELDS[t])), f"current-{t}")
              for t in FLAT_SOURCE_TABLES}
    flat = stored(patient_flat(FlatSources(**tables)), "patient-flat")
    stored(changelog.upsert_changelog(flat.limit(0), flat, ["patient_id"]), "patient-flat-upserts")
    return flat


def patient_flat_as_of(spark: SparkSession, data_dir: str,
                       as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """The flat patient table as it stood at ``as_of`` (record time)."""
    return patient_flat_from_raw(raw_as_of(_raw(spark, data_dir), as_of), clinical.DEFAULT_ID_TYPE)


def daily_patient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients at the end of every day of the log, with those who came and went."""
    return reporting.daily_patient_census(_raw(spark, data_dir))


def observation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live observation with its encounter, visit and patient, written as a table."""
    raw = _raw(spark, data_dir)
    return stored(reporting.observation_facts(raw, patient_flat_from_raw(raw)), "observation-facts")


def patient_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current unvoided patients joined to their current unvoided person rows."""
    raw = _raw(spark, data_dir)
    joined = _patient_person(current_table(raw, "patient"), current_table(raw, "person"))
    return joined.select("patient_id", "uuid", "gender", "birthdate")


def typed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current identifiers with the current name of their type; unknown types drop out."""
    raw = _raw(spark, data_dir)
    return _typed_identifiers(current_table(raw, "patient_identifier"),
                              current_table(raw, "patient_identifier_type")).select(
        "patient_identifier_id", "patient_id", "identifier", "type_name", "preferred", "voided")


def preferred_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's preferred name among current, unvoided name rows."""
    return pref.preferred_name(current_table(_raw(spark, data_dir), "person_name"))


def preferred_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's preferred address under reporting column names."""
    return pref.preferred_address(current_table(_raw(spark, data_dir), "person_address"))


def preferred_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unvoided identifier per patient and identifier type name."""
    raw = _raw(spark, data_dir)
    typed = _typed_identifiers(current_table(raw, "patient_identifier"),
                               current_table(raw, "patient_identifier_type"))
    return pref.preferred_identifier(typed).select("patient_id", "type_name",
                                                   "patient_identifier_id", "identifier")


def live_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the flat patient table."""
    return patient_flat_from_raw(_raw(spark, data_dir)).agg(F.count("*").alias("patients"))


def live_gender_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current persons per gender (voided included; null is its own group)."""
    return (current_table(_raw(spark, data_dir), "person", fields=clinical.fields("person", ["person_id", "gender"]))
            .groupBy("gender").agg(F.count("*").alias("persons")))


# ---------------------------------------------------------------- capture lines

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_rows(load(spark, data_dir, "capture_lines"), "line_id")


def _line_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_lines.unpack_lines(_lines(spark, data_dir))


def unpack_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope lines of the embedded capture engine, unpacked into change events."""
    return _line_events(spark, data_dir).select(*capture_lines.LINE_EVENT_COLUMNS)


def pack_keyed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable change records written as keyed envelope lines, also to text files."""
    packed = stored(capture_lines.pack_records(_raw(spark, data_dir)), "keyed-envelopes")
    sinks.write_text_lines(packed, f"{work_dir(spark, 'keyed-envelopes')}/lines", "line")
    return packed


def filter_table(spark: SparkSession, data_dir: str, name: str = "encounter") -> DataFrame:
    """Captured events of one table, matched case-sensitively."""
    return routing.filter_table(_line_events(spark, data_dir), name).select("seq", "table", "key", "op")


def table_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured events per table in first-seen order, logged once the lines are read."""
    result = stored(counts.table_event_counts(_line_events(spark, data_dir)), "table-event-counts")
    # One row per table: a bounded summary, logged when the source is drained.
    counts.log_rows(result.orderBy("position"), LOG, "captured events")
    return result


def session_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event of each two-second burst of changes to a captured row.

    Each burst's latest event is also written as a text line
    (``table+key:OP``) to a folder under the checkpoint root.
    """
    result = stored(sessions.session_latest(_line_events(spark, data_dir), gap_ms=2000), "session-latest")
    text = F.concat(F.col("table"), F.lit("+"), F.col("key"), F.lit(":"), F.col("op"))
    sinks.write_text_lines(result.select(text.alias("text")),
                           f"{work_dir(spark, 'latest-events')}/lines")
    return result


def render_event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured events as text lines: ``table+key:OP {values}``, also written to text files."""
    ev = _line_events(spark, data_dir)
    text = F.concat(F.col("table"), F.lit("+"), F.col("key"), F.lit(":"), F.col("op"), F.lit(" "),
                    F.coalesce(F.to_json(images.values()), F.lit("null")))
    rendered = stored(ev.select("seq", text.alias("text")), "event-text")
    sinks.write_text_lines(rendered, f"{work_dir(spark, 'event-text')}/lines")
    return rendered


def encounter_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed copy of the west server's encounters, maintained from the capture lines."""
    root = work_dir(spark, "encounter-mirror")
    target = mirror.KeyedTable(spark, f"{root}/mirror", ["id"])
    mirror.mirror_encounters(_line_events(spark, data_dir), target, batch_id=0)
    return target.read_current().select(*mirror.ENCOUNTER_MIRROR_COLUMNS)


def merged_site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of both capture paths in one table, rows of the two servers kept apart."""
    cols = ["server", "db", "table", "key", "op", "ts_ms"]
    recs = _events(spark, data_dir).select(F.lit("records").alias("origin"), "partition", "seq", *cols)
    lines = _line_events(spark, data_dir).select(F.lit("lines").alias("origin"),
                                                 F.lit(None).cast("int").alias("partition"), "seq", *cols)
    return recs.unionByName(lines)


# ---------------------------------------------------------------- per-event projections

def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's operation with snapshot and deleted-row flags."""
    ev = routing.classify_events(_events(spark, data_dir))
    return ev.select("topic", "partition", "seq", "op", "is_snapshot", "is_deleted")


def event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's current image: the old row for deletes, the new row otherwise."""
    return _events(spark, data_dir).select("topic", "partition", "seq", "op",
                                           images.values().alias("values"))


def entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's server, uuid, creation time, entity ids and owner."""
    return images.entity_keys(_events(spark, data_dir))


def add_site_field(spark: SparkSession, data_dir: str, field: str = "site") -> DataFrame:
    """Each event's images with ``field`` set to the source server."""
    ev = images.add_field(_events(spark, data_dir), field, F.col("server"))
    return ev.select("topic", "partition", "seq", "before", "after")


def alias_person_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person and patient ids of each event, each filling the other when missing."""
    person, patient = images.alias_person_patient(images.long_of("person_id"),
                                                  images.long_of("patient_id"))
    return _events(spark, data_dir).select("topic", "partition", "seq", person.alias("person_id"),
                                           patient.alias("patient_id"))


def typed_person_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person event's current image as typed columns."""
    ev = change_log.events_of_table(_raw(spark, data_dir), "person", SERVER, DB, distinct=True)
    fields = clinical.fields("person", ["person_id", "gender", "birthdate", "dead", "voided",
                                        "date_created"])
    return ev.select("topic", "partition", "seq", "op", *typed_columns(images.values(), fields))


def format_temporals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current persons' birth, death and creation dates as text."""
    people = current_table(_raw(spark, data_dir), "person",
                           fields=clinical.fields("person", ["person_id", "birthdate", "death_date",
                                                             "date_created"]))
    spec = {"birthdate": "date", "death_date": "timestamp", "date_created": "timestamp"}
    return temporal.format_temporals(people, spec).select(
        "person_id", "birthdate_text", "death_date_text", "date_created_text")


def column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column whose value an event changed, with old and new values."""
    return images.column_changes(_events(spark, data_dir))


# ---------------------------------------------------------------- routing

def _route(events: DataFrame) -> DataFrame:
    return events.select("topic", "partition", "seq", "table", "op")


def capture_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the captured clinical tables only."""
    return _route(routing.capture_allowlist(_events(spark, data_dir), DB, clinical.CAPTURED_TABLES))


def person_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events owned by a person directly (person tables and obs outside encounters)."""
    return _route(routing.person_events(_events(spark, data_dir)))


def patient_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the patient and patient identifier tables."""
    return _route(routing.patient_events(_events(spark, data_dir)))


def encounter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of encounters and of observations recorded in an encounter."""
    return _route(routing.encounter_events(_events(spark, data_dir)))


def program_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of program enrollments, their states and attributes."""
    return _route(routing.program_events(_events(spark, data_dir)))


def drop_voided_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events except snapshot reads of rows that were already voided."""
    ev = routing.drop_voided_snapshot(_events(spark, data_dir))
    return ev.select("topic", "partition", "seq", "op", "table")


# ---------------------------------------------------------------- per-row state and history

def latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event by event time of each row, deletes kept."""
    ev = _events(spark, data_dir, distinct=False).select(*ROW_KEY, "op", "ts_ms", "seq", "partition")
    return state.latest_event(ev).select(*ROW_KEY, "op", "ts_ms", "seq", "partition")


def preferred_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the best name event: live, preferred, newer, later."""
    ev = change_log.events_of_table(_raw(spark, data_dir), "person_name", SERVER, DB)
    latest = state.latest_event(ev.select(*ROW_KEY, "op", "ts_ms", "seq", "partition", "before", "after"))
    with_owner = latest.select("op", "ts_ms", "seq", images.values().alias("values"),
                               images.long_of("person_id").alias("person_id"))
    best = pref.preferred_event(with_owner.filter(F.col("person_id").isNotNull()), "person_id")
    return best.select("person_id", images.long_of("person_name_id", F.col("values")).alias("person_name_id"),
                       "op", "seq", "deleted")


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its version number and validity interval within its row."""
    return state.row_version_history(_events(spark, data_dir).select(
        "topic", "partition", "seq", *ROW_KEY, "op", "ts_ms"))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose event time runs backwards against earlier events of their row."""
    return state.out_of_order_events(_events(spark, data_dir).select(
        "topic", "partition", "seq", *ROW_KEY, "ts_ms"))


def collect_row_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, the ordered list of its events' operations and positions."""
    return state.collect_row_events(_events(spark, data_dir).select(*ROW_KEY, "seq", "partition", "op"))


# ---------------------------------------------------------------- enrichment

def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit attribute events with the patient of their visit filled in."""
    raw = _raw(spark, data_dir)
    ev = change_log.events_of_table(raw, "visit_attribute", SERVER, DB, distinct=True)
    child = ev.select("topic", "partition", "seq", images.long_of("visit_id").alias("visit_id"),
                      images.long_of("patient_id").alias("patient_id"))
    visits = current_table(raw, "visit", fields=clinical.fields("visit", ["visit_id", "patient_id"]))
    return enrich.lookup_enrich(child, visits, "patient_id", "visit_id").select(
        "topic", "partition", "seq", "visit_id", "patient_id")


def propagate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clinic event with its person, patient and encounter ids."""
    raw = _raw(spark, data_dir)
    ev = _events(spark, data_dir).filter(F.col("db") == F.lit(DB))
    ev = ev.select("topic", "partition", "seq", "table", images.values().alias("values"))
    ids = ev.select("topic", "partition", "seq", "table",
                    *[images.long_of(f, F.col("values")).alias(f) for f in enrich.ID_FIELDS])
    parents = {t: current_table(raw, t) for t in ["patient_program", "visit", "orders", "allergy"]}
    out = enrich.propagate_keys(ids, parents)
    return out.select("topic", "partition", "seq", "table", "person_id", "patient_id", "encounter_id")


def relationship_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship events split into one event per side; others passed through."""
    ev = enrich.relationship_fanout(_events(spark, data_dir))
    return ev.select("topic", "partition", "seq", "side", "table", "person_id", "related_to")


# ---------------------------------------------------------------- counts and reports

def table_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per table and operation under a combined label."""
    return counts.table_operation_counts(_events(spark, data_dir).select("table", "op"))


def replay_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative events per table at 10-second intervals of record time; totals are logged."""
    ev = stored(_events(spark, data_dir, extra=("timestamp",)).select("table", "timestamp"), "replayed")
    counts.log_rows(counts.replay_totals(ev), LOG, "replay totals")
    return counts.replay_progress(ev, interval_s=10)


def approx_changed_patients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, an estimate (within about 1%) of distinct persons with changes."""
    return counts.approx_changed_owners_daily(_events(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, exact event counts and approximate capture-lag percentiles."""
    ev = _events(spark, data_dir, extra=("timestamp", "source_ts_ms"))
    return counts.ingest_lag_quantiles(ev.select("table", "op", "timestamp", "source_ts_ms"))


def column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted tables per column name, from the database's column catalog."""
    return census.column_census(load(spark, data_dir, "db_columns"), DB)


def column_census_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field name seen in the log's row images, the sorted tables carrying it."""
    ev = _events(spark, data_dir, distinct=False).filter(F.col("db") == F.lit(DB))
    return census.column_census_from_log(ev.select("table", "before", "after"))


# ---------------------------------------------------------------- sessions

def person_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person events paired with name, address and attribute events of the same session."""
    return sessions.person_session_join(_events(spark, data_dir), gap_ms=2000)


def debounce_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, each burst of changes ended by a minute of quiet, with running counts."""
    return sessions.debounce(_events(spark, data_dir), gap_ms=60_000)


# ---------------------------------------------------------------- snapshots and audit

def snapshot_then_tail(spark: SparkSession, data_dir: str,
                       start: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Encounter copy as snapshot reads, then the log's later changes."""
    copy = load(spark, data_dir, "db_encounter")
    snap = snapshot.snapshot_events(copy, "encounter_id")
    ev = change_log.events_of_table(_raw(spark, data_dir).filter(
        F.col("timestamp") > F.lit(start).cast("timestamp")), "encounter", SERVER, DB, distinct=True)
    return snapshot.snapshot_then_tail(snap, ev)


def reconcile_database_copy(spark: SparkSession, data_dir: str, copied_at: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Patients and encounters rebuilt from the log against the tables copied at ``copied_at``."""
    raw = raw_as_of(_raw(spark, data_dir), copied_at)
    compared = [reconcile.compare_with_copy(change_log.events_of_table(raw, t, SERVER, DB), load(spark, data_dir, f"db_{t}"), f"{t}_id")
                .select(F.lit(t).alias("table"), "id", "status", "differing") for t in ("patient", "encounter")]
    return compared[0].unionByName(compared[1])


def last_changed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, the latest audit date across the patient row and its encounters."""
    return audit.last_changed_index(load(spark, data_dir, "db_patient"),
                                    [load(spark, data_dir, "db_encounter")])


def last_changed_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest change per owning person, from the change log alone."""
    ev = _events(spark, data_dir).filter(F.col("db") == F.lit(DB))
    return audit.last_changed_from_events(ev)


def changed_since_page(spark: SparkSession, data_dir: str, cursor_time: str = "2024-03-01T00:00:00Z",
                       cursor_id: int = 0, n: int = 100) -> DataFrame:
    """The next page of patients by rising last-change date after the cursor."""
    index = last_changed_index(spark, data_dir)
    return audit.changed_since(index, cursor_time, cursor_id, n).select(
        "patient_id", "date_changed", "deleted", "position")


# ---------------------------------------------------------------- graphs and orphans

def relationship_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families: connected groups of persons linked by current, unvoided relationships."""
    rel = pref.active(current_table(_raw(spark, data_dir), "relationship"))
    comps = graph.connected_components(rel, "person_a", "person_b")
    return comps.select(F.col("node").alias("person_id"), F.col("component").alias("group_id"), "size")


def orphan_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current observations whose encounter has no current row."""
    raw = _raw(spark, data_dir)
    obs = current_table(raw, "obs", fields=clinical.fields("obs", ["obs_id", "encounter_id", "person_id"]))
    enc = current_table(raw, "encounter", fields=clinical.fields("encounter", ["encounter_id"]))
    return (obs.filter(F.col("encounter_id").isNotNull())
            .join(enc, "encounter_id", "left_anti")
            .select("obs_id", "encounter_id", "person_id"))


# ---------------------------------------------------------------- streams and changelogs

def _run_flat_stream(spark: SparkSession, data_dir: str) -> flat_view.FlatPatientView:
    root = work_dir(spark, "patient-flat-stream")
    view = flat_view.FlatPatientView(spark, f"{root}/view")
    flat_view.run_flat_view(spark, table_path(data_dir, "change_records"), view,
                            f"{root}/checkpoint")
    return view


def patient_flat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat patient table maintained by a stream over the change log."""
    return _run_flat_stream(spark, data_dir).current()


def _run_ordered(spark: SparkSession, data_dir: str, name: str, make) -> DataFrame:
    """The table that ``make(spark, folder)`` keeps, after the whole log has streamed through it in order."""
    root = work_dir(spark, name)
    slices = ordered_log.store_log(_raw(spark, data_dir), f"{root}/log")
    table = make(spark, f"{root}/table")
    stream = ordered_log.read_slices(spark, f"{root}/log", slices_per_batch=ordered_log.slices_per_batch(slices))
    flat_view.run_until_drained(stream, table.process_batch, f"{root}/checkpoint")
    return table.current()


def ordered_log_replay(spark: SparkSession, data_dir: str, start: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """The log's records from ``start`` on, with the number of the ordered micro-batch that delivered each."""
    root = work_dir(spark, "ordered-log-replay")
    ordered_log.store_log(_raw(spark, data_dir), f"{root}/log", start=start)

    def write(records: DataFrame, batch_id: int) -> None:
        (records.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{root}/delivered/batch={batch_id}"))

    flat_view.run_until_drained(ordered_log.read_slices(spark, f"{root}/log"), write, f"{root}/checkpoint")
    delivered = batch_paths(spark, f"{root}/delivered")
    schema = f"{change_log.RAW_DDL}, batch bigint"
    return spark.read.schema(schema).parquet(*delivered) if delivered else spark.createDataFrame([], schema)


def session_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event of each burst of changes, kept by a stream over the capture lines."""
    root = work_dir(spark, "session-latest-stream")
    lines = load(spark, data_dir, "capture_lines").select("line_id", "line")
    slices = ordered_log.store_slices(lines, f"{root}/lines", "line_id", [])
    table = live_tables.LatestOfBursts(spark, f"{root}/table")
    stream = ordered_log.read_slices(spark, f"{root}/lines", "line_id bigint, line string", ordered_log.slices_per_batch(slices))
    flat_view.run_until_drained(stream, table.process_batch, f"{root}/checkpoint")
    return table.current()


def debounce_person_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's bursts of changes with running counts, kept by a stream over the log."""
    return _run_ordered(spark, data_dir, "debounce-stream", live_tables.DebouncedOwners)


def replay_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative events per table at 10-second intervals, kept by a stream over the log."""
    return _run_ordered(spark, data_dir, "progress-stream", live_tables.ReplayProgress)


def live_gender_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current persons per gender, kept by a stream over the log."""
    return _run_ordered(spark, data_dir, "gender-stream", LiveGroupCounts)


def preferred_name_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's preferred name, kept by a stream over the log."""
    return _run_ordered(spark, data_dir, "preferred-name-stream", live_tables.PreferredNames)


def mirror_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed copy of the east server's encounters, maintained from the message log."""
    target = KeyedTable(spark, f"{work_dir(spark, 'log-mirror')}/mirror", ["id"])
    events = _events(spark, data_dir, distinct=False).filter(F.col("server") == SERVER)
    # Offsets of two partitions can be equal; the partition breaks the tie.
    mirror.mirror_encounters(events.withColumn("seq", F.col("seq") * 65536 + F.col("partition")), target, batch_id=0)
    return target.read_current().select(*mirror.ENCOUNTER_MIRROR_COLUMNS)


def upsert_changelog_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat table rebuilt from the keyed upserts the stream publishes."""
    return _run_flat_stream(spark, data_dir).read_back()


def patient_upsert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts and deletes turning the table as of 2024-04-01 into the current one, as written records."""
    then, now = flat_sources_then_and_now(_raw(spark, data_dir), "2024-04-01T00:00:00Z")
    old = patient_flat(then, clinical.DEFAULT_ID_TYPE)
    new = patient_flat(now, clinical.DEFAULT_ID_TYPE)
    return stored(changelog.upsert_changelog(old, new, ["patient_id"]), "patient-upserts")


def patient_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat rows written to a keyed index, identifier and names first."""
    root = work_dir(spark, "patient-search-index")
    index = KeyedTable(spark, f"{root}/index", ["patient_id"])
    mirror.sync_search_index(patient_flat_from_raw(_raw(spark, data_dir)), index, batch_id=0)
    return index.read_current().select(*clinical.SEARCH_INDEX_COLUMNS)


def resumable_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log replayed by a resumable stream into a decoded event table."""
    root = work_dir(spark, "resumable-replay")
    replay = EventReplay(spark, f"{root}/out")
    replay.run(table_path(data_dir, "change_records"), f"{root}/checkpoint")
    return replay.events()


# ---------------------------------------------------------------- documents and SQL

def patient_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per patient with all of the patient's rows from eight tables."""
    return nested_documents.patient_documents(_raw(spark, data_dir))


def patient_document_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient documents as parts: one row per (patient, section, entry) with its image."""
    raw = _raw(spark, data_dir)
    return documents.document_parts({t: state.current_images(change_log.events_of_table(raw, t, SERVER, DB))
                                     for t in documents.DOCUMENT_TABLES})


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested patient documents as JSON text, one line each, also written to text files."""
    exported = stored(nested_documents.patient_documents_json(_raw(spark, data_dir)), "exported-documents")
    sinks.write_text_lines(exported, f"{work_dir(spark, 'exported-documents')}/lines", "document")
    return exported


def encounter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per encounter with its visit, observations and orders."""
    return nested_documents.encounter_documents(_raw(spark, data_dir))


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents a bounded run emits and the distinct patients among them."""
    patients = current_table(_raw(spark, data_dir), "patient",
                             fields=clinical.fields("patient", ["patient_id"]))
    return documents.document_stats(patients)


def patient_document_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient document parts kept as stream state; the latest emission per patient."""
    root = work_dir(spark, "patient-document-stream")
    stream = doc_stream.DocumentStream(spark, f"{root}/docs")
    stream.run(table_path(data_dir, "change_records"), f"{root}/checkpoint")
    return stream.documents()


def sql_over_changes(spark: SparkSession, data_dir: str,
                     query: str = sql_views.PATIENTS_BY_DECADE) -> DataFrame:
    """A user's SQL over current source tables and preferred views (default: patients by birth decade)."""
    return sql_views.sql_over_changes(spark, _raw(spark, data_dir), query)


# ---------------------------------------------------------------- log health and history

def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, how many records the log delivered more than once."""
    return counts.duplicate_deliveries(_raw(spark, data_dir))


def log_compaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, records, tombstones and keyless records against what compaction keeps."""
    raw = _raw(spark, data_dir)
    return counts.compaction_stats(raw, change_log.compact_change_log(raw))


def identifier_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name an identifier type has carried, with when each name took effect."""
    ev = change_log.events_of_table(_raw(spark, data_dir), "patient_identifier_type", SERVER, DB,
                                    distinct=True)
    hist = state.value_history(ev.select(*ROW_KEY, "seq", "partition", "ts_ms", "op", "after"), "name")
    return hist.select(to_long("key").alias("patient_identifier_type_id"),
                       F.col("value").alias("name"), "op", "first_seq", "from_ts_ms", "to_ts_ms")
