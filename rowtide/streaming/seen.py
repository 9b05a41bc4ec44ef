"""Telling new records from repeated ones across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.streaming.keyed_table import batch_paths

# Offsets that share a block; an unbroken log needs one row of state for each.
BLOCK = 1 << 16
PLACE = ["topic", "partition", "block"]


class SeenOffsets:
    """The offsets read so far, as unbroken intervals within blocks of each topic and partition."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _before(self, batch_id: int) -> DataFrame:
        earlier = batch_paths(self.spark, self.root, below=batch_id)
        schema = "topic string, partition int, block bigint, low bigint, high bigint"
        return self.spark.read.schema(schema).parquet(earlier[-1]) if earlier else self.spark.createDataFrame([], schema)

    def new_records(self, raw: DataFrame, batch_id: int) -> DataFrame:
        """Distinct records of ``raw`` that no batch before ``batch_id`` has read."""
        rows = raw.dropDuplicates(["topic", "partition", "offset"]).withColumn("block", F.floor(F.col("offset") / BLOCK))
        known = self._before(batch_id)
        same = [rows[c] == known[c] for c in PLACE]
        return rows.join(known, [*same, rows["offset"].between(known["low"], known["high"])], "left_anti").drop("block")

    def save(self, new: DataFrame, batch_id: int) -> None:
        """Remember the records ``new`` as read by ``batch_id``; doing it again changes nothing."""
        offset = F.col("offset")
        added = new.select("topic", "partition", F.floor(offset / BLOCK).alias("block"), offset.alias("low"), offset.alias("high"))
        in_order = Window.partitionBy(*PLACE).orderBy("low")
        reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.when(F.col("low") <= reached + 1, 0).otherwise(1)
        (self._before(batch_id).unionByName(added).withColumn("begins", begins)
         .withColumn("run", F.sum("begins").over(in_order)).groupBy(*PLACE, "run")
         .agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run")
         .write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}"))


class SeenTexts:
    """Texts read so far, as hashes stored by the day that the text speaks of."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new_rows(self, rows: DataFrame, text: str, ts_ms: str, batch_id: int) -> DataFrame:
        """Rows whose ``text`` no batch before ``batch_id`` has had; writes down those of this batch."""
        day = F.floor(F.col(ts_ms) / 86_400_000)
        marked = rows.withColumn("day", F.coalesce(day, F.lit(0))).withColumn("digest", F.sha2(text, 256))
        earlier = batch_paths(self.spark, self.root, below=batch_id)
        new = marked
        if earlier:
            days = [r.day for r in marked.select("day").distinct().collect()]  # as many as the batch has days
            seen = (self.spark.read.schema("digest string, day bigint").option("basePath", self.root).parquet(*earlier)
                    .filter(F.col("day").isin(days)))
            new = marked.join(seen.select("digest", "day"), ["digest", "day"], "left_anti")
        (new.select("digest", "day").repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/batch={batch_id}"))
        return new.drop("digest", "day")
