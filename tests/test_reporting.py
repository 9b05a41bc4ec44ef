"""The census, the fact table and nested documents against the same worked out from a log in plain Python."""

import datetime as dt
import json
import re

import pytest

from history import current_rows, made_up_log
from rows import raw_frame
from rowtide import jobs
from rowtide.operators import skew
from rowtide.plans import reporting
from rowtide.plans.patient_flat import patient_flat_from_raw


def number(row, name):
    return None if row.get(name) is None else int(row[name])


@pytest.mark.parametrize("seed", [1, 2])
def test_the_census_counts_the_patients_of_each_day(spark, seed):
    records = made_up_log(seed, 400, ("patient", "person"))
    expected, before = [], set()
    day, last = (f(r[3] for r in records).replace(hour=0, minute=0, second=0) for f in (min, max))
    while day <= last:
        midnight = day + dt.timedelta(days=1)
        state = current_rows([r for r in records if r[3] < midnight])
        there = {i for i, row in state["patient"].items() if row["voided"] == "0"
                 and state["person"].get(i, {}).get("voided") == "0"}
        expected.append((day.date(), len(there), len(there - before), len(before - there)))
        day, before = midnight, there
    got = reporting.daily_patient_census(raw_frame(spark, records)).orderBy("day").collect()
    assert [tuple(r) for r in got] == expected and any(r.removed for r in got)


def test_a_day_without_records_keeps_its_patients(spark):
    records = made_up_log(1, 30, ("patient", "person"))
    late = (*records[0][:2], 10_000, min(r[3] for r in records) + dt.timedelta(days=40), None, b"not a record")
    got = reporting.daily_patient_census(raw_frame(spark, [*records, late])).orderBy("day").collect()
    assert len(got) == 41 and len({r.patients for r in got[-30:]}) == 1
    assert reporting.daily_patient_census(raw_frame(spark, [])).count() == 0


@pytest.mark.parametrize("busy_part", [1000, 2])
def test_each_live_observation_is_one_fact(spark, monkeypatch, busy_part):
    monkeypatch.setattr(skew, "BUSY_PART", busy_part)  # every key is busy, or almost none
    records = made_up_log(3, 3000, people=60)
    raw, state = raw_frame(spark, records), current_rows(records)
    live = {t: {i: r for i, r in state[t].items() if r["voided"] == "0"} for t in state}
    expected = set()
    for obs_id, obs in live["obs"].items():
        person = int(obs["person_id"])
        if person in live["patient"] and person in live["person"]:
            encounter = live["encounter"].get(number(obs, "encounter_id"), {})
            visit = number(encounter, "visit_id")
            expected.add((obs_id, person, number(obs, "encounter_id"), visit))
    got = reporting.observation_facts(raw, patient_flat_from_raw(raw)).collect()
    assert {(r.obs_id, r.patient_id, r.encounter_id, r.visit_id) for r in got} == expected
    assert len(got) == len(expected) > 10 and got[0].__fields__ == reporting.FACT_COLUMNS


def test_exported_documents_read_back_as_they_were(spark, sf0001):
    documents = jobs.patient_documents(spark, sf0001)
    exported = jobs.export_documents(spark, sf0001)
    # JSON names are texts, so ids that are map keys come back as such.
    expected = {r.patient_id: json.loads(json.dumps(r.asDict(True))) for r in documents.collect()}
    assert {r.patient_id: json.loads(r.document) for r in exported.collect()} == expected and expected
