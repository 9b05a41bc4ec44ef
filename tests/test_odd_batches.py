"""Streams and decoding on input that lacks something: tables, rejects, keys, topic parts."""

import datetime as dt
import json

from rowtide.functions.typing import epoch_millis_to_timestamp
from rowtide.sources.change_log import RAW_DDL, decode_records, decode_rejects

NOW = dt.datetime(2024, 1, 1)


def record(table, offset, after, key=None, op="c", topic=None):
    # Made up for the test.
    value = json.dumps({"before": None, "after": after, "op": op, "ts_ms": 1, "source": {"table": table}})
    return (topic or f"emr_east.clinic.{table}", 0, offset, NOW, None if key is None else json.dumps(key).encode(),
            value.encode())


def person(i, offset):
    return record("person", offset, {"person_id": i, "gender": "F", "voided": 0}, {"person_id": i})


def test_bad_parts_of_a_record_spoil_nothing_else(spark):
    good = person(1, 0)
    rows = [good, good[:2] + (1,) + good[3:5] + (good[5] + b" xyz",),
            record("person", 2, {"person_id": 3}, {}), record("", 3, {"a": 1}, {"a": 1}, topic="emr_east")]
    log = spark.createDataFrame(rows, RAW_DDL)
    assert {(r.seq, r.key, r.table) for r in decode_records(log).collect()} == {
        (0, "1", "person"), (2, None, "person"), (3, "1", None)}
    assert [(r.offset, r.reason) for r in decode_rejects(log).collect()] == [(1, "malformed")]
    times = spark.createDataFrame([("1000",), (str(2**62),), (None,)], "ms string")
    assert [r[0] for r in times.select(epoch_millis_to_timestamp("ms").cast("long")).collect()] == [1, None, None]
