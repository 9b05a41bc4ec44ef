"""Locating stored tables: one parquet dataset per table name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# Rows that one task decodes. A file's split may hold a hundred times as many, as JSON texts compress well.
TASK_ROWS = 100_000


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Spread ``df`` by ``keys`` over at least as many tasks as there are cores, and one for each ``TASK_ROWS``.

    Decoding JSON takes time and memory for every record, while splits are cut by
    compressed size. So both a small log in one file and a large, well compressed one
    would be left to few tasks. ``keys`` should tell the rows apart; removing
    duplicates by them afterwards takes no further shuffle. Filters on the result
    still reach the scan.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
    return df.repartition(tasks, *keys)
