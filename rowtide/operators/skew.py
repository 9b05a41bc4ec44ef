"""Joining a large table to a lookup when some keys own a large share of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is busy with more than this part of all rows, so there are fewer busy keys than its inverse.
BUSY_PART = 1000
# Join keys that the rows of a busy key, and those without a key, are dealt to.
COPIES = 64


def spread_join(many: DataFrame, one: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``many`` joined to the row of ``one`` with its ``key`` (``how``: inner or left).

    ``one`` has at most one row for a key. The rows of a busy key are dealt to several
    join keys, and its row in ``one`` is copied to each, so no task gets them all.
    ``many`` is read three times and should be a stored table.
    """
    total = many.count()
    busy = (many.filter(F.col(key).isNotNull()).groupBy(key).count()
            .filter(F.col("count") * BUSY_PART > total).select(key, F.lit(True).alias("_busy")))
    part = F.pmod(F.xxhash64(*[c for c, kind in many.dtypes if not kind.startswith("map")]), F.lit(COPIES)).cast("int")
    dealt = (many.join(F.broadcast(busy), key, "left")
             .withColumn("_part", F.when(F.col("_busy") | F.col(key).isNull(), part).otherwise(0)).drop("_busy"))
    parts = F.when(F.col("_busy"), F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))
    copied = one.join(F.broadcast(busy), key, "left").withColumn("_part", F.explode(parts)).drop("_busy")
    return dealt.join(copied, [key, "_part"], how).drop("_part")
