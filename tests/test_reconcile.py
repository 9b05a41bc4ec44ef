"""The log compared with table copies. All rows are made up."""

import datetime as dt

from rows import envelope, raw_frame, record
from rowtide.plans.reconcile import compare_with_copy
from rowtide.sources.change_log import decode_records

T = dt.datetime(2024, 1, 1)
DDL = "patient_id long, note string, date_created timestamp, voided boolean"


def test_every_id_has_its_status_in_equal_and_unequal_ranges(spark):
    def image(i, **fields):
        return {"patient_id": i, "note": f"n{i}", "date_created": 1_704_067_200_000, "voided": 0} | fields

    records = [record("patient", i, {"patient_id": i}, envelope("c", after=image(i), table="patient")) for i in range(40)]
    records += [record("patient", 50, {"patient_id": 25}, envelope("u", after=image(25, note="N25", voided=1), table="patient")),
                record("patient", 51, {"patient_id": 26}, envelope("d", before=image(26), table="patient")),
                record("patient", 52, {"patient_id": 27}, envelope("u", after={"patient_id": 27, "voided": 0}, table="patient"))]
    rows = [(i, f"n{i}", T, False) for i in range(39)] + [(70, None, None, None)]
    rows[27] = (27, None, None, False)
    events = decode_records(raw_frame(spark, records))
    expected = {i: ("same", []) for i in range(39)} | {
        25: ("different", ["note", "voided"]), 26: ("only_database", []), 39: ("only_log", []), 70: ("only_database", [])}
    for range_size in (1, 10, 1000):
        got = compare_with_copy(events, spark.createDataFrame(rows, DDL), "patient_id", range_size).collect()
        assert {r.id: (r.status, r.differing) for r in got} == expected and len(got) == len(expected)
