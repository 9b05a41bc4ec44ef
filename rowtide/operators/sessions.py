"""Gap-based sessions per key, built to survive heavily skewed keys.

A session is a run of a key's events, ordered by ``(ts, tiebreak)``, in which
no event follows the previous one by more than ``gap``. The obvious plan, a
window partitioned by key, sends all events of one key to one task; a single
hot patient owning a large share of the log would then stall the job.

Instead each key's events are cut into time buckets. Sessions are found
inside each ``(key, bucket)`` with a small window, then stitched across
bucket edges using a per-bucket summary (first and last time, local session
count, event count), which has one row per bucket rather than per event. A
hot key therefore spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.images import long_of, owner
from rowtide.functions.typing import to_long
from rowtide.operators.state import ROW_KEY

DEFAULT_BUCKET_MS = 3_600_000


def sessionize(df: DataFrame, keys: Sequence[str], gap_ms: int, ts: str = "ts_ms",
               tiebreak: str = "seq", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Adds ``session_start`` (least ``ts`` of the event's session) and ``rank``.

    ``rank`` is the event's 1-based position among its key's events by
    ``(ts, tiebreak)``. A difference of exactly ``gap_ms`` stays in the session.
    """
    keys = list(keys)
    tcol = F.col(ts)
    d = df.withColumn("_bucket", F.floor(tcol / F.lit(bucket_ms)))
    local = Window.partitionBy(*keys, "_bucket").orderBy(ts, tiebreak)
    prev = F.lag(ts).over(local)
    d = d.withColumn("_new", prev.isNull() | ((tcol - prev) > F.lit(gap_ms)))
    d = (d.withColumn("_lstart", F.last(F.when(F.col("_new"), tcol), ignorenulls=True)
                      .over(local.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_lrank", F.row_number().over(local)))

    summary = d.groupBy(*keys, "_bucket").agg(
        F.min(ts).alias("_first_ts"), F.max(ts).alias("_last_ts"), F.count("*").alias("_n"),
        F.sum(F.col("_new").cast("long")).alias("_nsess"), F.max("_lstart").alias("_last_lstart"))
    over_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last_ts").over(over_buckets)
    summary = (summary
               .withColumn("_continues", prev_last.isNotNull()
                           & ((F.col("_first_ts") - prev_last) <= F.lit(gap_ms)))
               .withColumn("_passes", F.col("_continues") & (F.col("_nsess") == 1))
               .withColumn("_before", F.coalesce(
                   F.sum("_n").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               # Start of the session that is still open at the end of each bucket.
               .withColumn("_eff_last", F.last(F.when(~F.col("_passes"), F.col("_last_lstart")),
                                               ignorenulls=True)
                           .over(over_buckets.rowsBetween(Window.unboundedPreceding, 0))))
    summary = (summary
               .withColumn("_eff_first", F.when(F.col("_continues"),
                                                F.lag("_eff_last").over(over_buckets))
                           .otherwise(F.col("_first_ts")))
               .select(*keys, "_bucket", "_first_ts", "_eff_first", "_before"))

    # A missing key part is a key like any other, so the join matches nulls.
    other = {k: f"_of_{k}" for k in [*keys, "_bucket"]}
    same = [F.col(k).eqNullSafe(F.col(o)) for k, o in other.items()]
    joined = d.join(summary.withColumnsRenamed(other), same, "inner").drop(*other.values())
    start = F.when(F.col("_lstart") == F.col("_first_ts"), F.col("_eff_first")).otherwise(F.col("_lstart"))
    return (joined.withColumn("session_start", start)
            .withColumn("rank", F.col("_before") + F.col("_lrank"))
            .drop("_bucket", "_new", "_lstart", "_lrank", "_first_ts", "_eff_first", "_before"))


def session_latest(events: DataFrame, gap_ms: int = 2000, keys: Sequence[str] = ROW_KEY,
                   bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per burst of changes to a row: its span, size and latest event."""
    s = sessionize(events, keys, gap_ms, bucket_ms=bucket_ms)
    return (s.groupBy(*keys, "session_start")
            .agg(F.max("ts_ms").alias("session_end"), F.count("*").alias("events"),
                 F.max_by(F.struct("op", "seq", "ts_ms"), F.struct("ts_ms", "seq")).alias("w"))
            .select(*keys, "session_start", "session_end", "events",
                    F.col("w.op").alias("op"), F.col("w.seq").alias("seq"),
                    F.col("w.ts_ms").alias("ts_ms")))


def debounce(events: DataFrame, gap_ms: int = 60_000,
             bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per owner, one row per quiet-period-terminated burst, with a running event count.

    A burst ends when ``gap_ms`` of event time pass with no newer event of its
    owner; the last burst is emitted too.
    """
    owned = events.withColumn("owner", owner()).filter(F.col("owner").isNotNull())
    s = sessionize(owned.select("owner", "table", "seq", "ts_ms"), ["owner"], gap_ms,
                   bucket_ms=bucket_ms)
    return (s.groupBy("owner", "session_start")
            .agg(F.max("ts_ms").alias("burst_end"), F.count("*").alias("events"),
                 F.max("rank").alias("running_events"),
                 # Equal (ts_ms, seq) across tables is broken by the table name.
                 F.max_by(F.struct("table", "seq"), F.struct("ts_ms", "seq", "table")).alias("w"))
            .select("owner", "burst_end", "events", "running_events",
                    F.col("w.table").alias("last_table"), F.col("w.seq").alias("last_seq")))


PERSON_DETAIL_TABLES = ["person_name", "person_address", "person_attribute"]


def person_session_join(events: DataFrame, gap_ms: int = 2000,
                        bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Pairs each person event with the person's detail events of the same session.

    Sessions are formed over both sides together; the pairing is an equi-join
    on ``(person_id, session_start)``, so only events sharing a session meet.
    """
    left = (events.filter(F.col("table") == F.lit("person"))
            .select(to_long(F.col("key")).alias("person_id"),
                    F.lit("L").alias("side"), "table", "partition", "seq", "ts_ms"))
    right = (events.filter(F.col("table").isin(PERSON_DETAIL_TABLES))
             .select(long_of("person_id").alias("person_id"), F.lit("R").alias("side"),
                     "table", "partition", "seq", "ts_ms"))
    both = left.unionByName(right).filter(F.col("person_id").isNotNull())
    s = sessionize(both, ["person_id"], gap_ms, bucket_ms=bucket_ms)
    lhs = s.filter(F.col("side") == "L").select("person_id", "session_start",
                                                  F.col("seq").alias("person_seq"))
    rhs = s.filter(F.col("side") == "R").select("person_id", "session_start",
                                                  F.col("table").alias("other_table"),
                                                  F.col("partition").alias("other_partition"),
                                                  F.col("seq").alias("other_seq"))
    return lhs.join(rhs, ["person_id", "session_start"], "inner").select(
        "person_id", "session_start", "person_seq", "other_table", "other_partition", "other_seq")
