"""Column census: which tables carry each column name.

Two sources: the database's own column catalog, and the field names seen in
the change log's row images (useful when only the log is available).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_census(columns: DataFrame, schema: str) -> DataFrame:
    """From a catalog (``table_schema, table_name, column_name``): sorted tables per column."""
    pairs = (columns.filter(F.col("table_schema") == F.lit(schema))
             .select(F.lower("column_name").alias("column_name"),
                     F.lower("table_name").alias("table_name"))
             .distinct())
    return (pairs.groupBy("column_name")
            .agg(F.sort_array(F.collect_list("table_name")).alias("tables")))


def column_census_from_log(events: DataFrame) -> DataFrame:
    """Field names of both images of every event, with the sorted tables carrying them.

    Distinct (field, table) pairs are formed before grouping, so each group
    holds at most one entry per table.
    """
    empty = F.array().cast("array<string>")
    names = F.array_union(F.coalesce(F.map_keys("before"), empty),
                          F.coalesce(F.map_keys("after"), empty))
    pairs = (events.select(F.lower("table").alias("table_name"), F.explode(names).alias("c"))
             .select(F.lower("c").alias("column_name"), "table_name")
             .distinct())
    return (pairs.groupBy("column_name")
            .agg(F.sort_array(F.collect_list("table_name")).alias("tables")))
