"""Gap sessions, checked against a direct per-key scan, including bucket-edge stitching."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.operators.sessions import debounce, session_latest, sessionize


def brute_sessions(events, gap):
    """{key: [(start, end, count, last_seq)]} by scanning each key's sorted events."""
    out = {}
    for key in {e[0] for e in events}:
        evs = sorted((ts, seq) for k, ts, seq in events if k == key)
        sessions, cur = [], None
        for ts, seq in evs:
            if cur is None or ts - cur[1] > gap:
                cur = [ts, ts, 0, seq]
                sessions.append(cur)
            cur[1], cur[2], cur[3] = ts, cur[2] + 1, seq
        out[key] = [tuple(s) for s in sessions]
    return out


def _frame(spark, events):
    rows = [("s", "d", "t", k, "UPDATE", ts, seq) for k, ts, seq in events]
    return spark.createDataFrame(rows, "server string, db string, table string, key string, "
                                       "op string, ts_ms long, seq long")


def test_gap_boundary(spark):
    ev = [("a", 0, 1), ("a", 2000, 2), ("a", 4001, 3)]
    got = sorted((r.session_start, r.session_end, r.events, r.seq)
                 for r in session_latest(_frame(spark, ev), 2000).collect())
    assert got == [(0, 2000, 2, 2), (4001, 4001, 1, 3)]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_bucketed_sessions_equal_direct_scan(spark, seed):
    rnd = random.Random(seed)
    events, seq = [], 0
    for key in ["a", "b", "hot"]:
        ts = rnd.randint(0, 5000)
        for _ in range(rnd.randint(1, 60 if key == "hot" else 10)):
            ts += rnd.choice([0, 1, 500, 1999, 2000, 2001, 3000, 7000])
            seq += 1
            events.append((key, ts, seq))
    # Small buckets force sessions to cross many bucket edges.
    got = session_latest(_frame(spark, events), gap_ms=2000, bucket_ms=700).collect()
    want = brute_sessions(events, 2000)
    assert sorted((r.key, r.session_start, r.session_end, r.events, r.seq) for r in got) == \
        sorted((k, *s) for k, ss in want.items() for s in ss)


def test_debounce_running_counts(spark):
    rows = [("person", 1, 0, {"person_id": "7"}), ("obs", 2, 30_000, {"person_id": "7"}),
            ("obs", 3, 200_000, {"person_id": "7"}), ("visit", 4, 10, {"patient_id": "8"}),
            ("users", 5, 10, {"user_id": "1"})]
    df = spark.createDataFrame([(t, s, ts, "INSERT", img, None) for t, s, ts, img in rows],
                               "table string, seq long, ts_ms long, op string, "
                               "after map<string,string>, before map<string,string>")
    got = sorted((r.owner, r.burst_end, r.events, r.running_events, r.last_table, r.last_seq)
                 for r in debounce(df, 60_000, bucket_ms=50_000).collect())
    assert got == [(7, 30_000, 2, 2, "obs", 2), (7, 200_000, 1, 3, "obs", 3), (8, 10, 1, 1, "visit", 4)]


def test_sessionize_ranks_events_per_key(spark):
    events = [("a", 5, 1), ("a", 1, 2), ("a", 9000, 3), ("b", 1, 4)]
    got = sorted((r.key, r.seq, r["rank"]) for r in
                 sessionize(_frame(spark, events), ["key"], 2000, bucket_ms=1000).collect())
    assert got == [("a", 1, 2), ("a", 2, 1), ("a", 3, 3), ("b", 4, 1)]
