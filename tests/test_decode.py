"""Decoding change records: operations, tombstones, copies and the quarantine."""

import re

from pyspark.sql import functions as F

from rows import envelope, raw_frame, record
from rowtide.sources import change_log


def _records():
    person = {"person_id": 1, "gender": "F", "voided": 0, "weight": 250.0, "alive": True}
    return [
        record("person", 0, {"person_id": 1}, envelope("c", after=person)),
        record("person", 0, {"person_id": 1}, envelope("c", after=person)),   # delivered twice
        record("person", 1, {"person_id": 2}, envelope("i", after={"person_id": 2})),
        record("person", 2, {"person_id": 3}, envelope("x", after={"person_id": 3})),
        # A deliberately truncated value, made up for the test.
        record("person", 3, {"person_id": 4}, b'{"before":null,"after":{"person_id":4'),
        record("person", 4, {"person_id": 1}, None),                         # tombstone
        # Bytes that are not UTF-8, made up for the test.
        record("person", 5, {"person_id": 5}, b'\xff\xfe{"op":"c"}'),
        record("person", 6, None, envelope("t")),                             # truncate
        record("person", 7, {"person_id": 1}, b'[1, 2]'),
    ]


def test_events_and_rejects_cover_every_record_once(spark):
    raw = raw_frame(spark, _records())
    events = change_log.decode_records(raw).orderBy("seq").collect()
    assert [(e.seq, e.op, e.key, e.table, e.server, e.db) for e in events] == [
        (0, "INSERT", "1", "person", "emr_east", "clinic"),
        (1, "INSERT", "2", "person", "emr_east", "clinic")]
    first = events[0].after
    assert first["gender"] == "F" and first["voided"] == "0"
    assert first["weight"] == "250.0" and first["alive"] == "true"
    rejects = {(r.offset, r.reason) for r in change_log.decode_rejects(raw).collect()}
    assert rejects == {(2, "unknown_op"), (3, "malformed"), (5, "malformed"), (6, "unknown_op"),
                       (7, "malformed")}


def test_numbers_keep_their_digits(spark):
    # Texts that look like numbers behind a field name stay as they are.
    after = r'{"a":0.10, "b" : -1.50e3,"c":1E5,"d":12345678901234567890,"e":"x\": 0.10, y","f":": 0.20,","g":7}'
    value = '{"before":null,"after":' + after + ',"op":"c","ts_ms":5,"source":{}}'
    raw = raw_frame(spark, [record("obs", 0, {"obs_id": 1}, value.encode())])
    assert change_log.decode_records(raw).first().after == {
        "a": "0.10", "b": "-1.50e3", "c": "1E5", "d": "12345678901234567890", "e": 'x": 0.10, y', "f": ": 0.20,", "g": "7"}


def test_only_texts_with_a_fraction_or_an_exponent_are_searched_for_numbers():
    # Made-up fields; the last ones look like numbers inside texts.
    for number in ("0.10", "-3.50", "1e5", "-2E-7", "12.0e+3"):
        text = f'{{"dose" : {number} , "uuid":"a"}}'
        assert re.search(change_log.WRITTEN_NUMBER, text) and re.search(change_log.FRACTION_OR_EXPONENT, text)
    assert not re.search(change_log.FRACTION_OR_EXPONENT, '{"id":12,"at":-5,"version":"1.8.1.Final","uuid":"0126E5"}')
