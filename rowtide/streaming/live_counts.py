"""Group counts over a table's current rows, kept up to date from a change stream.

Each micro-batch merges its changes into keyed state, then adjusts the
previous counts by the changed rows only: minus one for each changed key's
old row, plus one for its new row. An update that moves a row to another
group moves one count; a delete lowers its group; a group reaching zero
disappears. The work per batch follows the size of the batch, not of the
table. Counts are written per batch in overwrite mode, so a retried batch
gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.plans import clinical
from rowtide.streaming.flat_view import read_record_stream, run_until_drained
from rowtide.streaming.keyed_table import batch_paths
from rowtide.streaming.source_state import SourceState, TableSpec


class LiveGroupCounts:
    """Current rows of ``table`` per distinct value of ``group_cols`` (nulls form a group)."""

    def __init__(self, spark: SparkSession, root: str, table: str = "person",
                 key_col: str = "person_id", group_cols: Sequence[str] = ("gender",),
                 count_col: str = "persons", server: str = clinical.DEFAULT_SERVER,
                 db: str = clinical.DEFAULT_DB):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table
        self.group_cols = list(group_cols)
        self.count_col = count_col
        spec = TableSpec(table, clinical.fields(table, [key_col, *group_cols]), None)
        self.state = SourceState(spark, f"{self.root}/state", [spec], server, db)
        self.counts_root = f"{self.root}/counts"

    def _previous(self, batch_id: int) -> DataFrame | None:
        earlier = batch_paths(self.spark, self.counts_root, below=batch_id)
        return self.spark.read.parquet(earlier[-1]) if earlier else None

    def process_batch(self, raw_batch: DataFrame, batch_id: int) -> None:
        try:
            result = self.state.apply(raw_batch, batch_id)
            g = self.group_cols
            plus = result.new_changed[self.table].groupBy(*g).agg(F.count("*").alias("_d"))
            minus = (result.old_changed[self.table].groupBy(*g)
                     .agg((-F.count("*")).alias("_d")))
            parts = plus.unionByName(minus)
            previous = self._previous(batch_id)
            if previous is not None:
                parts = parts.unionByName(previous.select(*g, F.col(self.count_col).alias("_d")))
            counts = (parts.groupBy(*g).agg(F.sum("_d").alias(self.count_col))
                      .filter(F.col(self.count_col) > 0))
            counts.write.mode("overwrite").parquet(f"{self.counts_root}/batch={batch_id}")
        finally:
            self.state.release()

    def current(self) -> DataFrame:
        paths = batch_paths(self.spark, self.counts_root)
        if not paths:
            raise ValueError("no batch has been written")
        return self.spark.read.parquet(paths[-1])

    def run(self, source_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
            timeout_s: float | None = None) -> None:
        stream = read_record_stream(self.spark, source_path, max_files_per_trigger)
        run_until_drained(stream, self.process_batch, checkpoint, timeout_s)
