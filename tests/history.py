"""A small made-up change log with updates, deletes, late and repeated records, and its state in plain Python."""

from __future__ import annotations

import json
import random

from rows import envelope, record

IDS = {"patient": "patient_id", "person": "person_id", "encounter": "encounter_id", "visit": "visit_id", "obs": "obs_id",
       "orders": "order_id", "person_name": "person_name_id", "person_address": "person_address_id",
       "person_attribute": "person_attribute_id"}
HOUR = 3600


def made_up_log(seed: int, size: int = 500, tables=tuple(IDS), people: int = 8) -> list[tuple]:
    rng = random.Random(seed)
    records, existing = [], {}
    for offset in range(size):
        table = rng.choice(tables)
        key = rng.randrange(1, people + 1 if table in ("patient", "person") else 2 * people)
        image = {IDS[table]: key, "voided": rng.choice([0, 0, 0, 1, None]), "note": rng.choice(["a", "é", None])}
        if table in ("patient", "visit", "encounter", "orders"):
            image["patient_id"] = key if table == "patient" else rng.randrange(1, people + 2)
        else:
            image["person_id"] = key if table == "person" else rng.randrange(1, people + 2)
        if table in ("obs", "orders"):
            image["encounter_id"] = rng.choice([None, *range(1, 2 * people)])
        if table == "encounter":
            image["visit_id"] = rng.choice([None, *range(1, 2 * people)])
        before = existing.get((table, key))
        op = "d" if before and rng.random() < 0.25 else "u" if before else "c"
        existing[table, key] = None if op == "d" else image
        # Some records are written later than their place in the log says.
        seconds = offset * HOUR // 2 + rng.choice([0, 0, 0, 40 * HOUR])
        value = envelope(op, after=None if op == "d" else image, before=before, table=table)
        records.append(record(table, offset, {IDS[table]: key}, value, seconds=seconds))
    return records + rng.sample(records, size // 10)


def current_rows(records: list[tuple]) -> dict[str, dict[int, dict]]:
    """For each table, the current image of each id, as texts."""
    state = {table: {} for table in IDS}
    for topic, _, _, _, key, value in sorted({r[2]: r for r in records}.values(), key=lambda r: r[2]):
        table, event = topic.split(".")[2], json.loads(value)
        row_id = next(iter(json.loads(key).values()))
        state[table].pop(row_id, None)
        if event["op"] != "d":
            state[table][row_id] = {k: None if v is None else str(v) for k, v in event["after"].items()}
    return state
