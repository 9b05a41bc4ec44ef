"""Approximate statistics stay within their stated error; groups equal a union-find."""

from pyspark.sql import functions as F

from rowtide import jobs
from rowtide.functions.images import owner
from rowtide.operators.preferred import active
from rowtide.plans.patient_flat import current_table
from rowtide.sources import change_log


def test_daily_owner_estimates_within_five_percent(spark, sf001):
    ev = jobs._events(spark, sf001)
    exact = {r.day: r.n for r in
             ev.filter(F.col("op") != "READ")
             .select(F.to_date(F.timestamp_millis("ts_ms")).alias("day"), owner().alias("o"))
             .filter("o IS NOT NULL").groupBy("day").agg(F.count_distinct("o").alias("n")).collect()}
    approx = {r.day: r.approx_owners for r in jobs.approx_changed_patients_daily(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_lag_percentiles_are_within_one_percent_of_rank(spark, sf001):
    ev = jobs._events(spark, sf001, extra=("timestamp", "source_ts_ms")).filter(F.col("op") != "READ")
    lags = {}
    for r in ev.select("table", (F.unix_millis("timestamp") - F.col("source_ts_ms")).alias("lag")).collect():
        lags.setdefault(r.table, []).append(r.lag)
    got = {r.table: r for r in jobs.ingest_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for table, values in lags.items():
        values.sort()
        n = len(values)
        assert got[table].events == n
        for q, est in [(0.5, got[table].p50), (0.95, got[table].p95), (0.99, got[table].p99)]:
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (table, q)


def test_relationship_groups_equal_union_find(spark, sf001):
    raw = change_log.read_change_records(spark, f"{sf001}/change_records.parquet")
    rows = active(current_table(raw, "relationship")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r.person_a is not None and r.person_b is not None:
            a, b = find(r.person_a), find(r.person_b)
            parent[max(a, b)] = min(a, b)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want = {(x, min(m), len(m)) for m in members.values() for x in m}
    got = {tuple(r) for r in jobs.relationship_groups(spark, sf001).collect()}
    assert got == want
