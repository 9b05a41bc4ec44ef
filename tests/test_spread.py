"""Tests that work and files are cut by the number of rows, not by how the input is stored."""

import glob

from pyspark.sql import functions as F

from rowtide.sources import change_log, tables


def test_a_well_compressed_log_is_decoded_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    raw = spark.range(2000, numPartitions=2).select(
        F.lit("s.d.t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(b'{"id": 1}').alias("key"), F.lit(b'{"op": "c", "after": {"id": 1}}').alias("value"))
    spread = tables.spread_rows(raw.union(raw), *change_log.POSITION)
    events = change_log.decode_records(spread)
    assert spread.rdd.getNumPartitions() == 40
    assert events.count() == 2000 and events.rdd.glom().map(len).max() < 200
