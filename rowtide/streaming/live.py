"""Streaming forms of burst compaction and ingest progress.

Burst compaction keeps the latest event of each run of changes to a row,
where a run ends after ``gap`` of event time without a newer change. As a
stream it is a ``session_window`` aggregate in append mode: a session is
emitted once the watermark passes its end, so the watermark delay bounds how
late an event may arrive and still join its session. Progress reporting is a
per-table running aggregate in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.state import ROW_KEY


def with_event_time(events: DataFrame, ts_ms: str = "ts_ms") -> DataFrame:
    """Adds ``event_time``, the event's ``ts_ms`` as a timestamp for watermarks and windows."""
    return events.withColumn("event_time", F.timestamp_millis(F.col(ts_ms)))


def session_latest_stream(events: DataFrame, gap_ms: int = 2000, watermark_delay: str = "1 minute",
                          keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Latest event of each burst of changes to a row, for a stream of events.

    Event times are whole milliseconds, so a session window of ``gap_ms + 1``
    milliseconds keeps two events exactly ``gap_ms`` apart in one session, as
    the batch form does.
    """
    timed = with_event_time(events).withWatermark("event_time", watermark_delay)
    window = F.session_window("event_time", f"{gap_ms + 1} milliseconds")
    return (timed.groupBy(*keys, window.alias("session"))
            .agg(F.min("ts_ms").alias("session_start"), F.max("ts_ms").alias("session_end"),
                 F.count("*").alias("events"),
                 F.max_by(F.struct("op", "seq", "ts_ms"), F.struct("ts_ms", "seq")).alias("w"))
            .select(*keys, "session_start", "session_end", "events", F.col("w.op").alias("op"),
                    F.col("w.seq").alias("seq"), F.col("w.ts_ms").alias("ts_ms")))


def ingest_progress_stream(events: DataFrame) -> DataFrame:
    """Running events per table with the first and last record times (update mode)."""
    return (events.groupBy("table")
            .agg(F.count("*").alias("events"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))
