"""Debouncing a live stream: emit an owner's burst once it has been quiet for a while.

Per owner the state is one small record: the open burst (first and last
event time, size, latest table and position) and the running event count.
Each micro-batch extends or closes the open burst with the owner's new
events, in event-time order; a burst is emitted when a newer event starts a
new burst, or when the watermark passes its last event plus the quiet gap
(an event-time timeout). State per owner stays constant in size however many
events the owner has, and only the owner's events of one micro-batch are
handled together.

Events must reach the stream in event-time order per owner, up to the
watermark delay; an event older than an emitted burst cannot reopen it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowtide.functions.images import owner

OUTPUT_DDL = ("owner bigint, burst_end bigint, events bigint, running_events bigint, "
              "last_table string, last_seq bigint")
STATE_DDL = ("burst_start bigint, burst_end bigint, events bigint, running bigint, "
             "last_ts bigint, last_seq bigint, last_table string")


def _later(ts, seq, table, cur_ts, cur_seq, cur_table) -> bool:
    return (ts, seq, table) > (cur_ts, cur_seq, cur_table)


def _debounce_group(gap_ms: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (owner_id,) = key
        out = []
        cur = list(state.get) if state.exists else None

        def emit(c):
            out.append((owner_id, c[1], c[2], c[3], c[6], c[5]))

        if state.hasTimedOut:
            if cur is not None:
                emit(cur)
            state.remove()
        else:
            frames = [b for b in batches if len(b)]
            if frames:
                events = pd.concat(frames).sort_values(["ts_ms", "seq", "table"])
                for ts, seq, table in zip(events["ts_ms"], events["seq"], events["table"]):
                    ts, seq = int(ts), int(seq)
                    if cur is not None and ts - cur[1] > gap_ms:
                        emit(cur)
                        cur = [ts, ts, 0, cur[3], ts, seq, table]
                    elif cur is None:
                        cur = [ts, ts, 0, 0, ts, seq, table]
                    cur[1] = max(cur[1], ts)
                    cur[2] += 1
                    cur[3] += 1
                    if _later(ts, seq, table, cur[4], cur[5], cur[6]):
                        cur[4], cur[5], cur[6] = ts, seq, table
                state.update(tuple(cur))
                state.setTimeoutTimestamp(cur[1] + gap_ms + 1)
        yield pd.DataFrame(out, columns=["owner", "burst_end", "events", "running_events",
                                         "last_table", "last_seq"])

    return step


def debounce_stream(events: DataFrame, gap_ms: int = 60_000,
                    watermark_delay: str = "1 minute") -> DataFrame:
    """Per owner, each burst of changes once ``gap_ms`` of event time pass without a newer one."""
    owned = (events.withColumn("owner", owner()).filter(F.col("owner").isNotNull())
             .select("owner", "table", "seq", "ts_ms",
                     F.timestamp_millis("ts_ms").alias("event_time"))
             .withWatermark("event_time", watermark_delay))
    return owned.groupBy("owner").applyInPandasWithState(
        _debounce_group(gap_ms), OUTPUT_DDL, STATE_DDL, "append", GroupStateTimeout.EventTimeTimeout)
