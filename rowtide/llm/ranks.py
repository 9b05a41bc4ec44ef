"""Running totals within groups of any size, without gathering a group in one task.

Each group is cut into ranges of a shuffled position in [0, 1). The totals of
the ranges are summed first (a few thousand rows a group); each range then
needs only its own rows and the sum of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def shuffled_position(seed: int, *columns: str | Column) -> Column:
    """A position in [0, 1) that only the seed and the values decide."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def row_hash(rows: DataFrame, column: str = "row") -> Column:
    """A hash of all that ``column`` holds; maps are hashed as text."""
    return F.xxhash64(F.to_json(column) if "map<" in rows.schema[column].dataType.simpleString() else F.col(column))


def running_total(rows: DataFrame, group: str, position: str, value: Column, ties: list[Column]) -> DataFrame:
    """Adds ``before``, the sum of ``value`` over the group's earlier rows, and ``total``, over all of them.

    Rows are taken by ``position`` and then ``ties``; ``group`` must not be null.
    """
    ranged = rows.withColumn("range", F.floor(F.col(position) * RANGES))
    sums = ranged.groupBy(group, "range").agg(F.sum(value).alias("in_range"))
    whole = Window.partitionBy(group)
    starts = sums.select(
        group, "range", F.sum("in_range").over(whole).alias("total"),
        (F.sum("in_range").over(whole.orderBy("range")) - F.col("in_range")).alias("start"))
    earlier = Window.partitionBy(group, "range").orderBy(position, *ties).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(starts, [group, "range"])
            .withColumn("before", F.col("start") + F.sum(value).over(earlier) - value)
            .drop("range", "start"))
