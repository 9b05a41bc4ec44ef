"""Initial snapshots: a database copy turned into READ events ahead of the log.

A capture connector first reads every existing row, then follows the log.
Offline, the copy is a table (read in parallel splits, or from a database in
parallel key ranges); its rows become READ events with ``seq`` 0, placed
before every log event, whose ``seq`` is shifted up by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIVE_OPS = ["INSERT", "UPDATE", "DELETE"]
SNAPSHOT_COLUMNS = ["source_part", "key", "op", "seq", "partition"]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int,
                     upper: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def snapshot_events(copy: DataFrame, key_col: str) -> DataFrame:
    """One READ event per row of a table copy, keyed by ``key_col`` as text."""
    return copy.select(F.lit("snapshot").alias("source_part"),
                       F.col(key_col).cast("string").alias("key"),
                       F.lit("READ").alias("op"), F.lit(0).cast("bigint").alias("seq"),
                       F.lit(None).cast("int").alias("partition"))


def snapshot_then_tail(snapshot: DataFrame, tail_events: DataFrame) -> DataFrame:
    """Snapshot reads followed by the tail's live changes, tail positions shifted by one."""
    tail = (tail_events.filter(F.col("op").isin(LIVE_OPS))
            .select(F.lit("tail").alias("source_part"), "key", "op",
                    (F.col("seq") + F.lit(1)).alias("seq"), "partition"))
    return snapshot.select(*SNAPSHOT_COLUMNS).unionByName(tail)
