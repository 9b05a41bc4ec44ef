"""Counts, progress reports and approximate statistics over change events.

All are hash aggregates with map-side partial aggregation, so a table or
owner with a large share of the events adds one partial row per task, not a
large group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.images import owner


def table_operation_counts(events: DataFrame) -> DataFrame:
    """Events per (table, operation) under the label ``'<table> - <OP>'``."""
    return (events.groupBy("table", "op").agg(F.count("*").alias("events"))
            .select(F.concat_ws(" - ", "table", "op").alias("label"), "events"))


def table_event_counts(events: DataFrame) -> DataFrame:
    """Events per table with its first event by ``(ts_ms, seq)``, numbered in first-seen order.

    The numbering runs over the per-table summary, one row per table.
    """
    per_table = (events.groupBy("table")
                 .agg(F.count("*").alias("events"),
                      F.min_by(F.struct("seq", "op", "ts_ms"), F.struct("ts_ms", "seq")).alias("f"))
                 .select("table", "events", F.col("f.seq").alias("first_seq"),
                         F.col("f.op").alias("first_op"), F.col("f.ts_ms").alias("first_ts_ms")))
    order = Window.orderBy("first_ts_ms", "first_seq")
    return per_table.withColumn("position", F.row_number().over(order).cast("int"))


def events_per_interval(events: DataFrame, interval_s: int = 10) -> DataFrame:
    """Per table and interval of the record ``timestamp``: events and the first record's time."""
    step = interval_s * 1_000_000
    window_start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(step)) * F.lit(step))
    return (events.groupBy("table", window_start.alias("window_start"))
            .agg(F.count("*").alias("events"), F.min("timestamp").alias("first_in_window")))


def cumulative_progress(per_interval: DataFrame) -> DataFrame:
    """Adds each table's running total and first record time to its counts per interval."""
    by_table = Window.partitionBy("table").orderBy("window_start")
    return per_interval.select(
        "table", "window_start", "events",
        F.sum("events").over(by_table.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
        F.min("first_in_window").over(Window.partitionBy("table")).alias("first_seen"))


def replay_progress(events: DataFrame, interval_s: int = 10) -> DataFrame:
    """Per table and record-time interval: events, running total and the table's first record.

    ``events`` carries the record ``timestamp``. Intervals without events are absent.
    """
    return cumulative_progress(events_per_interval(events, interval_s))


def replay_totals(events: DataFrame) -> DataFrame:
    """Total events and the first and last record times of a replay."""
    return events.agg(F.count("*").alias("events"), F.min("timestamp").alias("first_seen"),
                      F.max("timestamp").alias("last_seen"))


def approx_changed_owners_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an estimate of the distinct owners with non-snapshot changes.

    HyperLogLog++ with relative standard deviation ``rsd``; the set of days is exact.
    """
    owned = (events.filter(F.col("op") != F.lit("READ"))
             .select(F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int"))
                     .alias("day"), owner().alias("owner"))
             .filter(F.col("owner").isNotNull()))
    return (owned.groupBy("day")
            .agg(F.approx_count_distinct("owner", rsd).cast("double").alias("approx_owners")))


def ingest_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per table, exact counts and approximate 50/95/99th percentiles of capture lag.

    Lag is the record's append time minus the source commit time, in ms;
    snapshot reads are excluded. ``percentile_approx`` keeps a mergeable
    sketch per task, with rank error at most ``1 / accuracy`` of the count.
    """
    lag = (F.unix_millis("timestamp") - F.col("source_ts_ms")).cast("double")
    live = events.filter(F.col("op") != F.lit("READ")).withColumn("lag_ms", lag)
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (live.groupBy("table").agg(F.count("*").alias("events"), q.alias("q"))
            .select("table", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Per topic: records, distinct record positions and extra deliveries of the same record."""
    per_record = (raw.groupBy("topic", "partition", "offset").agg(F.count("*").alias("copies")))
    return (per_record.groupBy("topic")
            .agg(F.sum("copies").alias("records"), F.count("*").alias("distinct_records"),
                 F.sum(F.col("copies") - 1).alias("extra_deliveries"),
                 F.max("copies").alias("max_copies")))


def compaction_stats(raw: DataFrame, compacted: DataFrame) -> DataFrame:
    """Per topic: distinct records, tombstones, keyless records and records kept by compaction."""
    distinct = raw.dropDuplicates(["topic", "partition", "offset"])
    before = distinct.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.sum(F.col("value").isNull().cast("long")).alias("tombstones"),
        F.sum(F.col("key").isNull().cast("long")).alias("keyless"))
    after = compacted.groupBy("topic").agg(F.count("*").alias("kept"))
    return (before.join(after, "topic", "left")
            .select("topic", "records", "tombstones", "keyless",
                    F.coalesce("kept", F.lit(0)).alias("kept")))


def log_rows(summary: DataFrame, logger, label: str) -> None:
    """Log each row of a small summary (one row per table or one total row).

    Only summaries whose size is fixed by the schema (tables, totals) come
    here, so bringing them to the driver is bounded.
    """
    for row in summary.collect():
        logger.info("%s: %s", label, ", ".join(f"{k}={v}" for k, v in row.asDict().items()))
