"""Streaming burst compaction equals the batch form; value histories and text sinks."""

import os

from rowtide.operators.sessions import session_latest
from rowtide.operators.state import value_history
from rowtide.streaming.live import session_latest_stream

DDL = "server string, db string, table string, key string, op string, ts_ms long, seq long"


def test_session_stream_equals_batch(spark, tmp_path):
    rows = [("s", "d", "t", "a", "INSERT", 0, 1), ("s", "d", "t", "a", "UPDATE", 2000, 2),
            ("s", "d", "t", "a", "UPDATE", 4001, 3), ("s", "d", "t", "b", "INSERT", 10, 4),
            ("s", "d", "t", "b", "DELETE", 1500, 5), ("s", "d", "t", "a", "UPDATE", 3900, 6)]
    src = tmp_path / "events"
    spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(str(src / "part1"))
    # A far-future event moves the watermark past every real session.
    spark.createDataFrame([("s", "d", "t", "zz", "INSERT", 10_000_000, 99)], DDL) \
        .coalesce(1).write.parquet(str(src / "part2"))
    stream = (spark.readStream.schema(DDL).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(src)))
    query = (session_latest_stream(stream, 2000, "0 seconds").writeStream.outputMode("append")
             .format("memory").queryName("bursts")
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination(120)
    query.stop()
    got = {tuple(r) for r in spark.sql("SELECT * FROM bursts WHERE key <> 'zz'").collect()}
    want = {tuple(r) for r in session_latest(spark.createDataFrame(rows, DDL), 2000).collect()}
    assert got == want


def test_value_history_collapses_repeats(spark):
    ev = spark.createDataFrame(
        [("s", "d", "t", "3", 1, 0, 100, "READ", {"name": "National ID"}),
         ("s", "d", "t", "3", 2, 0, 200, "UPDATE", {"name": "National ID"}),
         ("s", "d", "t", "3", 3, 0, 300, "UPDATE", {"name": "National Card"}),
         ("s", "d", "t", "3", 4, 0, 400, "DELETE", None)],
        "server string, db string, table string, key string, seq long, partition int, ts_ms long, "
        "op string, after map<string,string>")
    got = {(r.value, r.first_seq, r.from_ts_ms, r.to_ts_ms) for r in value_history(ev, "name").collect()}
    assert got == {(None, 4, 400, None), ("National Card", 3, 300, 400), ("National ID", 1, 100, 300)}


def test_debounce_stream_equals_batch(spark, tmp_path):
    from rowtide.operators.sessions import debounce
    from rowtide.streaming.debounce import debounce_stream
    ddl = ("table string, seq long, ts_ms long, op string, after map<string,string>, "
           "before map<string,string>")
    t0 = 1_704_067_200_000
    first = [("person", 1, t0, "INSERT", {"person_id": "7"}, None),
             ("obs", 2, t0 + 30_000, "INSERT", {"person_id": "7"}, None),
             ("visit", 3, t0 + 10, "INSERT", {"patient_id": "8"}, None)]
    second = [("obs", 4, t0 + 90_000, "INSERT", {"person_id": "7"}, None),
              ("obs", 5, t0 + 200_000, "INSERT", {"person_id": "7"}, None),
              ("users", 6, t0 + 200_000, "INSERT", {"user_id": "1"}, None)]
    # An owner far in the future moves the watermark past every real burst.
    flush = [("person", 7, t0 + 100_000_000, "INSERT", {"person_id": "999"}, None)]
    src = tmp_path / "events"
    for i, rows in enumerate([first, second, flush]):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(str(src / f"part{i}"))
    stream = (spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(src)))
    query = (debounce_stream(stream, 60_000, "0 seconds").writeStream.outputMode("append")
             .format("memory").queryName("bursts_debounced")
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination(180)
    query.stop()
    got = {tuple(r) for r in spark.sql("SELECT * FROM bursts_debounced WHERE owner <> 999").collect()}
    want = {tuple(r) for r in debounce(spark.createDataFrame(first + second, ddl), 60_000).collect()}
    assert got == want
