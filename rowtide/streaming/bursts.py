"""Bursts of changes, kept right while events arrive late, in any order.

A burst is stored as what can be merged: its first and last time, its number of
events and its latest event. A batch's events make bursts of their own first. These
meet the stored bursts of the same key that are near enough to touch them. Bursts that
grow together become one, and the rows they replace are deleted. So no event is ever
too late, and no batch reads the history again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.operators.sessions import sessionize
from rowtide.streaming.keyed_table import DELETED, ORDER, KeyedTable

SPAN_MS = 86_400_000


class BurstTable:
    """Bursts of the events of each key, ended by more than ``gap_ms`` without another one.

    ``latest`` names the columns kept of a burst's latest event, the greatest by
    ``ts_ms`` and then ``ties``.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], gap_ms: int, latest: Sequence[str],
                 ties: Sequence[str] = ("seq",)):
        self.keys, self.gap_ms, self.latest, self.ties = list(keys), gap_ms, list(latest), list(ties)
        self.table = KeyedTable(spark, f"{root.rstrip('/')}/bursts", ["who", "session_start"])

    def _of_batch(self, events: DataFrame) -> DataFrame:
        # Keys may have null parts; their JSON text is never null.
        events = events.withColumn("who", F.to_json(F.struct(*self.keys)))
        place = F.struct("ts_ms", *self.ties)
        return (sessionize(events, ["who"], self.gap_ms).groupBy("who", "session_start")
                .agg(F.max("ts_ms").alias("session_end"), F.count("*").alias("events"), F.max(place).alias("place"),
                     F.max_by(F.struct(*self.keys, *self.latest), place).alias("last")))

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Merge events that no earlier batch had; a repeated ``batch_id`` gives the same table."""
        # Finding the bursts reads the events twice; only their few columns are kept, not the records.
        events = events.persist()
        made = self._of_batch(events).persist()
        try:
            stored = self.table.read_state(below=batch_id)
            pieces, near = made, None
            if stored is not None:
                spans = made.groupBy("who").agg((F.min("session_start") - self.gap_ms).alias("from"),
                                                (F.max("session_end") + self.gap_ms).alias("to"))
                near = (stored.filter(~F.col(DELETED)).join(spans, "who")
                        .filter((F.col("session_end") >= F.col("from")) & (F.col("session_start") <= F.col("to"))).select(made.columns))
                pieces = made.unionByName(near)
            in_order = Window.partitionBy("who").orderBy("session_start")
            reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
            merged = (pieces.withColumn("begins", F.when(F.col("session_start") - reached <= self.gap_ms, 0).otherwise(1))
                      .withColumn("burst", F.sum("begins").over(in_order)).groupBy("who", "burst")
                      .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                           F.sum("events").alias("events"), F.max("place").alias("place"), F.max_by("last", "place").alias("last"))
                      .drop("burst"))
            changes = merged.withColumn(DELETED, F.lit(False))
            if near is not None:
                keys = ["who", "session_start"]
                replaced = near.select(*keys).join(merged.select(*keys), keys, "left_anti").withColumn(DELETED, F.lit(True))
                changes = changes.unionByName(replaced, allowMissingColumns=True)
            self.table.merge(changes.withColumn(ORDER, F.lit(batch_id).cast("bigint")), batch_id)
        finally:
            made.unpersist()
            events.unpersist()

    def current(self) -> DataFrame:
        """The bursts of all events so far: keys, ``session_start``, ``session_end``, ``events`` and the latest event."""
        rows = self.table.read_current()
        return rows.select(*[f"last.{k}" for k in self.keys], "session_start", "session_end", "events",
                           *[F.col(f"last.{c}").alias(c) for c in self.latest])


def with_running_events(bursts: DataFrame, key: str, span_ms: int = SPAN_MS) -> DataFrame:
    """Adds ``running_events``, the key's events up to the end of each burst.

    Spans of time are summed first, so a busy key's bursts are spread over many tasks.
    """
    placed = bursts.withColumn("span", F.floor(F.col("session_start") / span_ms))
    before = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(key, "span").agg(F.sum("events").alias("in_span"))
              .select(key, "span", F.coalesce(F.sum("in_span").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy(key, "span").orderBy("session_start").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(starts, [key, "span"]).withColumn("running_events", F.col("before") + F.sum("events").over(within))
            .drop("span", "before"))
