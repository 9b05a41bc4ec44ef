"""Current rows, latest events and the preferred-row choice."""

import datetime as dt

from rows import envelope, raw_frame, record
from rowtide.functions import images
from rowtide.operators import preferred, state
from rowtide.plans import clinical
from rowtide.sources import change_log


def test_current_rows_follow_inserts_updates_and_deletes(spark):
    recs = [
        record("person", 0, {"person_id": 1}, envelope("c", after={"person_id": 1, "voided": 0})),
        record("person", 1, {"person_id": 1}, envelope("u", after={"person_id": 1, "voided": 1})),
        record("person", 2, {"person_id": 2}, envelope("c", after={"person_id": 2})),
        record("person", 3, {"person_id": 2}, envelope("d", before={"person_id": 2})),
        record("person", 4, {"person_id": 3}, envelope("c", after={"person_id": 3, "gender": "M"})),
        record("person", 5, {"person_id": 3}, envelope("d", before={"person_id": 3})),
        record("person", 6, {"person_id": 3}, envelope("c", after={"person_id": 3, "gender": "F"})),
    ]
    events = change_log.decode_records(raw_frame(spark, recs), distinct=False)
    rows = state.materialize(events, clinical.fields("person", ["person_id", "gender", "voided"]))
    got = sorted((r.person_id, r.gender, r.voided) for r in rows.collect())
    # The voided row stays (voiding is not deleting); the re-inserted row is the new one.
    assert got == [(1, None, True), (3, "F", None)]
    active = preferred.active(rows).collect()
    assert active == []


def test_latest_event_orders_by_event_time_and_keeps_deletes(spark):
    recs = [
        record("person", 0, {"person_id": 1}, envelope("c", after={"person_id": 1}, ts_ms=100)),
        record("person", 1, {"person_id": 1}, envelope("d", before={"person_id": 1}, ts_ms=300)),
        record("person", 2, {"person_id": 1}, envelope("u", after={"person_id": 1}, ts_ms=200)),
        record("person", 3, {"person_id": 2}, envelope("c", after={"person_id": 2}, ts_ms=100)),
        record("person", 4, {"person_id": 2}, envelope("u", after={"person_id": 2}, ts_ms=100)),
    ]
    events = change_log.decode_records(raw_frame(spark, recs))
    got = sorted((r.key, r.op, r.seq) for r in state.latest_event(events).collect())
    assert got == [("1", "DELETE", 1), ("2", "UPDATE", 4)]


def test_preferred_name_rules(spark):
    d = dt.datetime
    names = spark.createDataFrame([
        (10, 1, "Old", "Pref", True, d(2020, 1, 1), False),
        (11, 1, "New", "Unpref", False, d(2023, 1, 1), False),
        (20, 2, None, "NoDate", None, None, False),
        (21, 2, "Dated", "X", False, d(2021, 1, 1), False),
        (31, 3, "B", "Tie", True, d(2022, 1, 1), False),
        (30, 3, "A", "Tie", True, d(2022, 1, 1), False),
        (40, 4, None, "NullGiven", True, d(2022, 1, 1), False),
        (41, 4, "Runner", "Up", False, d(2024, 1, 1), False),
        (50, 5, "Voided", "V", True, d(2022, 1, 1), True),
        (51, 5, "NullVoided", "V", True, d(2022, 1, 1), None),
    ], "person_name_id long, person_id long, given_name string, family_name string, "
       "preferred boolean, date_created timestamp, voided boolean")
    got = {r.person_id: (r.person_name_id, r.given_name) for r in preferred.preferred_name(names).collect()}
    assert got == {1: (10, "Old"), 2: (21, "Dated"), 3: (30, "A"), 4: (40, None)}


def test_preferred_event_prefers_live_rows(spark):
    recs = [
        record("person_name", 0, {"person_name_id": 1},
               envelope("c", after={"person_name_id": 1, "person_id": 9, "preferred": 1,
                                    "date_created": 10}, table="person_name", ts_ms=100)),
        record("person_name", 1, {"person_name_id": 1},
               envelope("d", before={"person_name_id": 1, "person_id": 9, "preferred": 1},
                        table="person_name", ts_ms=200)),
        record("person_name", 2, {"person_name_id": 2},
               envelope("c", after={"person_name_id": 2, "person_id": 9, "preferred": 0,
                                    "date_created": 5}, table="person_name", ts_ms=50)),
    ]
    events = change_log.decode_records(raw_frame(spark, recs))
    latest = state.latest_event(events).select(
        "op", "ts_ms", "seq", images.values().alias("values"),
        images.long_of("person_id").alias("person_id"))
    best = preferred.preferred_event(latest, "person_id").collect()
    assert [(b.person_id, b.seq, b.deleted) for b in best] == [(9, 2, False)]


def test_then_and_now_equal_separate_runs(spark, sf001):
    from compare import spark_rows
    from rowtide.plans.patient_flat import current_table, raw_as_of
    raw = change_log.read_change_records(spark, f"{sf001}/change_records.parquet")
    cutoff = "2024-04-01 00:00:00"
    fields = clinical.fields("person_name")
    events = change_log.events_of_table(raw, "person_name", "emr_east", "clinic", extra=("timestamp",))
    then, now = state.materialize_then_and_now(events, fields, cutoff)
    cols = [f.name for f in fields]
    assert spark_rows(then, cols) == spark_rows(current_table(raw_as_of(raw, cutoff), "person_name"), cols)
    assert spark_rows(now, cols) == spark_rows(current_table(raw, "person_name"), cols)
