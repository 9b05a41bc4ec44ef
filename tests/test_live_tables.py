"""Stream tables equal their batch forms after late, repeated and re-run batches, and across a restart."""

import random

import pytest
from rows import envelope, raw_frame, record
from rowtide.sources.change_log import RAW_DDL, decode_records
from rowtide.streaming.seen import SeenOffsets


def rows(frame, columns=None):
    return sorted(map(str, frame.select(columns or frame.columns).collect()))


def changes(seed, size=240):
    """Made-up changes of a few persons, many within a minute of each other, in no order of event time."""
    rng = random.Random(seed)
    return [record("person_name", i, {"person_name_id": rng.randrange(6)}, envelope(
        rng.choice("cuud"), after={"person_id": rng.choice([1, 1, 1, 2, 3])}, before={"person_id": 1},
        ts_ms=1_704_067_200_000 + 1000 * rng.randrange(6000), table="person_name"), partition=i % 2, seconds=i) for i in range(size)]


def test_offsets_are_kept_as_unbroken_intervals(spark, tmp_path):
    seen = SeenOffsets(spark, str(tmp_path))
    offsets = [[*range(0, 50), 70], [*range(40, 70), 65_535, 65_536], [3, 70, 71, 65_537]]
    new = []
    for number, batch in enumerate(offsets):
        found = seen.new_records(raw_frame(spark, [record("obs", o, None, None) for o in batch + batch[:2]]), number)
        new.append(sorted(r.offset for r in found.collect()))
        seen.save(found, number)
    assert new == [offsets[0], [*range(50, 70), 65_535, 65_536], [71, 65_537]]
    assert {(r.block, r.low, r.high) for r in seen._before(3).collect()} == {(0, 0, 71), (0, 65_535, 65_535), (1, 65_536, 65_537)}
