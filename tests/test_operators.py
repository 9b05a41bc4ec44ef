"""Enrichment, fan-out, diffs, components, changelogs, mirrors and documents on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from rows import envelope, raw_frame, record
from rowtide.functions import images
from rowtide.operators import enrich, graph
from rowtide.operators.state import current_images
from rowtide.plans import changelog, documents
from rowtide.sources import change_log


def _events(spark, rows):
    return spark.createDataFrame(
        [(t, p, s, "emr_east", "clinic", tbl, k, op, ts, b, a) for t, p, s, tbl, k, op, ts, b, a in rows],
        "topic string, partition int, seq long, server string, db string, table string, key string, "
        "op string, ts_ms long, before map<string,string>, after map<string,string>")


def test_column_changes(spark):
    ev = _events(spark, [
        ("t", 0, 1, "person", "1", "UPDATE", 1, {"a": "1", "b": None, "c": "3"},
         {"a": "1", "b": "2", "c": None}),
        ("t", 0, 2, "person", "2", "INSERT", 1, None, {"a": "5", "b": None}),
        ("t", 0, 3, "person", "3", "DELETE", 1, {"a": "6"}, None),
    ])
    got = sorted(tuple(r) for r in images.column_changes(ev).collect())
    assert got == [("t", 0, 1, "b", None, "2"), ("t", 0, 1, "c", "3", None),
                   ("t", 0, 2, "a", None, "5"), ("t", 0, 3, "a", "6", None)]


def test_relationship_fanout_and_site_field(spark):
    ev = _events(spark, [
        ("t", 0, 1, "relationship", "1", "INSERT", 1, None, {"person_a": "4", "person_b": "4"}),
        ("t", 0, 2, "person", "2", "INSERT", 1, None, {"person_id": "2"}),
    ])
    got = sorted((r.seq, r.side, r.person_id, r.related_to)
                 for r in enrich.relationship_fanout(ev).collect())
    assert got == [(1, "a", 4, 4), (1, "b", 4, 4), (2, None, 2, None)]
    sited = images.add_field(ev, "site", F.col("server")).orderBy("seq").collect()
    assert sited[0].after["site"] == "emr_east" and sited[0].before is None


def test_lookup_fills_only_missing_keys(spark):
    children = spark.createDataFrame(
        [("t", 0, 1, 10, None), ("t", 0, 2, 11, None), ("t", 0, 3, None, None), ("t", 0, 4, 10, 99)],
        "topic string, partition int, seq long, visit_id long, patient_id long")
    visits = spark.createDataFrame([(10, 7)], "visit_id long, patient_id long")
    got = sorted((r.seq, r.patient_id) for r in
                 enrich.lookup_enrich(children, visits, "patient_id", "visit_id").collect())
    assert got == [(1, 7), (2, None), (3, None), (4, 99)]


def test_propagate_keys_orders_rules(spark):
    ids = spark.createDataFrame(
        [("t", 0, 1, "visit_attribute", None, None, None, None, 5, None, None),
         ("t", 0, 2, "obs", 3, None, None, None, None, None, None),
         ("t", 0, 3, "drug_order", None, None, None, None, None, 8, None)],
        "topic string, partition int, seq long, table string, person_id long, patient_id long, "
        "encounter_id long, patient_program_id long, visit_id long, order_id long, allergy_id long")
    parents = {
        "patient_program": spark.createDataFrame([], "patient_program_id long, patient_id long"),
        "visit": spark.createDataFrame([(5, 50)], "visit_id long, patient_id long"),
        "orders": spark.createDataFrame([(8, 80, 800)], "order_id long, patient_id long, encounter_id long"),
        "allergy": spark.createDataFrame([], "allergy_id long, patient_id long"),
    }
    got = sorted((r.seq, r.person_id, r.patient_id, r.encounter_id)
                 for r in enrich.propagate_keys(ids, parents).collect())
    # Aliasing comes first, so looked-up patients are not copied to person_id.
    assert got == [(1, None, 50, None), (2, 3, 3, None), (3, None, 80, 800)]


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 5), (7, 8), (8, 1), (20, 30)], "src long, dst long")
    got = sorted(tuple(r) for r in graph.connected_components(edges).collect())
    assert got == [(1, 1, 5), (2, 1, 5), (3, 1, 5), (5, 5, 1), (7, 1, 5), (8, 1, 5),
                   (20, 20, 2), (30, 20, 2)]


def test_upsert_changelog_round_trip(spark):
    ddl = "patient_id long, name string, born date"
    old = spark.createDataFrame([(1, "a", dt.date(2000, 1, 1)), (2, "b", None), (3, "c", None)], ddl)
    new = spark.createDataFrame([(1, "a", dt.date(2000, 1, 1)), (2, "B", None), (4, None, None)], ddl)
    recs = changelog.upsert_changelog(old, new, ["patient_id"])
    got = sorted((r.patient_id, r.op) for r in recs.collect())
    assert got == [(2, "upsert"), (3, "delete"), (4, "upsert")]
    assert recs.filter("patient_id = 4").first().value == '{"patient_id":4,"name":null,"born":null}'
    # Published after a first full load, the records rebuild the new table.
    first = changelog.upsert_changelog(spark.createDataFrame([], ddl), old, ["patient_id"])
    log = first.withColumn("n", F.lit(0)).unionByName(recs.withColumn("n", F.lit(1)))
    back = changelog.read_upsert_changelog(log, ["patient_id"], ddl, ["n"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in new.collect())


def test_documents_have_stubs_and_need_a_patient_row(spark):
    recs = [
        record("patient", 0, {"patient_id": 1}, envelope("c", after={"patient_id": 1}, table="patient")),
        record("person", 0, {"person_id": 1}, envelope("c", after={"person_id": 1}, table="person")),
        record("person", 1, {"person_id": 2}, envelope("c", after={"person_id": 2}, table="person")),
        record("obs", 0, {"obs_id": 5}, envelope("c", after={"obs_id": 5, "person_id": 1, "encounter_id": 99},
                                                   table="obs")),
        record("obs", 1, {"obs_id": 6}, envelope("c", after={"obs_id": 6, "person_id": 1}, table="obs")),
        record("encounter", 0, {"encounter_id": 50},
               envelope("c", after={"encounter_id": 50, "patient_id": 1, "visit_id": 7}, table="encounter")),
    ]
    raw = raw_frame(spark, recs)
    current = {t: current_images(change_log.events_of_table(raw, t, "emr_east", "clinic"))
               for t in documents.DOCUMENT_TABLES}
    parts = documents.document_parts(current)
    got = sorted((r.patient_id, r.section, r.entry_id, r.parent_id, r.stub) for r in parts.collect())
    assert got == [(1, "encounter_obs", 5, 99, False), (1, "encounters", 50, 7, False),
                   (1, "encounters", 99, None, True), (1, "patient", 1, None, False),
                   (1, "person", 1, None, False), (1, "standalone_obs", 6, None, False),
                   (1, "visits", 7, None, True)]
    doc = documents.assemble_documents(parts).first()
    assert set(doc.encounters) == {50, 99} and doc.encounters[99].obs == {5: {"obs_id": "5",
                                                                               "person_id": "1",
                                                                               "encounter_id": "99"}}
    assert doc.visits[7].encounter_ids == [50]
