"""Keeping patient documents as state and emitting them when they change.

Per micro-batch the eight source tables are merged into keyed state with
their row images, the patients touched by the batch (old and new owners) are
found, and the document parts of exactly those patients are rebuilt from
state and emitted, provided the patient has a current patient row. The last
emission per patient is its current document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.typing import LONG, Field
from rowtide.plans import clinical
from rowtide.plans.documents import DOCUMENT_TABLES, PART_COLUMNS, document_parts
from rowtide.streaming.flat_view import read_record_stream, run_until_drained
from rowtide.streaming.keyed_table import batch_paths
from rowtide.streaming.source_state import SourceState, TableSpec


def _spec(table: str) -> TableSpec:
    _, id_field, owner_field, _ = DOCUMENT_TABLES[table]
    fields = [Field(id_field, LONG)] + ([Field(owner_field, LONG)] if owner_field != id_field else [])
    return TableSpec(table, fields, owner_field, keep_image=True)


class DocumentStream:
    """State and emitted documents of one document-maintaining stream."""

    def __init__(self, spark: SparkSession, root: str, server: str = clinical.DEFAULT_SERVER,
                 db: str = clinical.DEFAULT_DB):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = SourceState(spark, f"{self.root}/state", [_spec(t) for t in DOCUMENT_TABLES],
                                 server, db, owner_col="patient_id")
        self.emitted_root = f"{self.root}/emitted"
        self.touched_root = f"{self.root}/touched"

    def process_batch(self, raw_batch: DataFrame, batch_id: int) -> None:
        try:
            result = self.state.apply(raw_batch, batch_id)
            # Read by one join per table; cached for the batch (a bounded set of ids).
            affected = result.affected.persist()
            current = {t: self._affected_images(t, df, affected) for t, df in result.live.items()}
            parts = document_parts(current).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            parts.write.mode("overwrite").parquet(f"{self.emitted_root}/batch={batch_id}")
            # Patients recomputed by this batch; one left without parts has no document now.
            (affected.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(f"{self.touched_root}/batch={batch_id}"))
            affected.unpersist()
        finally:
            self.state.release()

    @staticmethod
    def _affected_images(table: str, live: DataFrame, affected: DataFrame) -> DataFrame:
        owner_field = DOCUMENT_TABLES[table][2]
        return (live.join(affected.withColumnRenamed("patient_id", owner_field), owner_field,
                          "left_semi")
                .select(F.col("image").alias("after")))

    def emitted(self) -> DataFrame:
        """Every emission: document parts with the batch that emitted them."""
        return self.spark.read.parquet(*batch_paths(self.spark, self.emitted_root))

    def documents(self) -> DataFrame:
        """Current documents: each patient's parts from the last batch that recomputed it."""
        touched = self.spark.read.parquet(*batch_paths(self.spark, self.touched_root))
        last = touched.groupBy("patient_id").agg(F.max("batch_id").alias("batch_id"))
        return self.emitted().join(last, ["patient_id", "batch_id"], "left_semi").select(*PART_COLUMNS)

    def run(self, source_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
            timeout_s: float | None = None) -> None:
        stream = read_record_stream(self.spark, source_path, max_files_per_trigger)
        run_until_drained(stream, self.process_batch, checkpoint, timeout_s)
