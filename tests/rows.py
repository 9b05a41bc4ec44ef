"""Small hand-built change records for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from rowtide.sources.change_log import RAW_DDL

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def envelope(op, after=None, before=None, ts_ms=1_704_067_200_000, table="person",
             server="emr_east", db="clinic", snapshot="false"):
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": ts_ms,
                       "source": {"name": server, "db": db, "table": table, "snapshot": snapshot,
                                  "ts_ms": ts_ms - 5}, "transaction": None}).encode()


def record(table, offset, key, value, partition=0, seconds=0, server="emr_east", db="clinic"):
    k = None if key is None else json.dumps(key).encode()
    return (f"{server}.{db}.{table}", partition, offset, T0 + dt.timedelta(seconds=seconds), k, value)


def raw_frame(spark, records):
    return spark.createDataFrame(records, RAW_DDL)
